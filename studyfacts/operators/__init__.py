"""DataFrame transformations that can be chained with ``DataFrame.transform``."""

from pyspark import cloudpickle

from studyfacts import calling, clients, kernels

# These modules contain all the Python code that runs in tasks. Pickle them by value so the
# package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(calling)
cloudpickle.register_pickle_by_value(clients)
cloudpickle.register_pickle_by_value(kernels)
