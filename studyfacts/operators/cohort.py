"""Match patients to studies at scale without materializing patient-study pairs.

Patients that are equivalent under every study's criteria form a *cell*, and studies that accept the
same patients share a *rule*. Each rule is decomposed into a few disjoint *boxes*: one sex, one medical
history, one BMI axis node and one age axis node (see ``ranges``). A cell belongs to a few boxes and
matches a rule if and only if they share one. Each side is therefore pre-aggregated per box and
equi-joined to the other. Cost scales with patients plus studies, however many share a condition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import count, islice

from pyspark.sql import DataFrame, Row

from studyfacts.functions import sql
from studyfacts.functions.sql import to_columns, literal
from studyfacts.functions.text import normalize_name
from studyfacts.operators.ranges import Grid, AxisColumns
from studyfacts.operators.rows import (
    create_small_dataframe,
    join_evenly,
    join_aggregate,
    get_shuffle_partitions,
    top_k_per_key,
)
from studyfacts.preset import KEY
from studyfacts.scratch import checkpoint

# Maps each patient history flag to the study fact that excludes it. Flag i is bit i of the history bitmask.
EXCLUSION_FLAG_BY_HISTORY = {
    "has_diabetes": "excludes_diabetes",
    "had_bariatric_surgery": "excludes_prior_bariatric_surgery",
    "is_pregnant": "excludes_pregnancy",
}

_SCALES = {
    "bmi": AxisColumns("min_bmi", "max_bmi", "bmi"),
    "age": AxisColumns("min_age_years", "max_age_years", "age_years"),
}

# The study ranking order, and a struct that sorts the same way (bitwise NOT reverses the sort order).
_RANKING_ORDER = ["enrollment DESC NULLS LAST", KEY]
_CANDIDATE_STRUCT = f"struct(enrollment IS NULL AS size_unknown, ~enrollment AS smallness, {KEY}, enrollment)"
_BEST_CANDIDATE_AGGS = ("sum(candidates) AS candidates", "min(best) AS best")
_COMPETITION_COLUMNS = ("rivals", "rival_enrollment")
_COMPETITION_AGGS = tuple(f"sum({name}) AS {name}" for name in _COMPETITION_COLUMNS)
# Columns that distinguish the cells and the rules, respectively, within one box.
_SLOTS = "bmi_slot, age_slot"
_SPANS = "bmi_span, age_span"


def _bits(flags: Iterable[str]) -> str:
    return " + ".join(f"if({flag}, {1 << bit}, 0)" for bit, flag in enumerate(flags))


def _repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition before an explode. Based on the input size alone, Spark would run it in a single task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


class StudyIndex:
    """Index of eligibility rules for studies with valid facts, status, enrollment, sex and ages in years.

    Patients are matched on BMI, age, sex and history; with ``by_condition``, their main condition
    must also be one of the study's conditions. A null BMI or age fails any bound, and a null flag is
    treated as false. HbA1c is ignored because the facts don't say whether it is a lower or upper bound.
    Passing the ``patients`` to be matched avoids a sort.
    """

    def __init__(
        self,
        studies: DataFrame,
        by_condition: bool = False,
        patients: DataFrame | None = None,
    ):
        self._condition = ["condition"] if by_condition else []
        self._rule = [
            *self._condition,
            "for_sex",
            "required",
            "barred",
            "bmi_span",
            "age_span",
        ]
        self._box = [*self._condition, "for_sex", "history", "bmi_node", "age_node"]
        self._cell = [*self._condition, "sex", "history", "bmi_slot", "age_slot"]

        conditions = f"array_distinct(array_compact(transform(conditions, c -> {normalize_name('c')})))"
        bounds = checkpoint(
            studies.selectExpr(
                KEY,
                "enrollment",
                "overall_status <=> 'RECRUITING' AS recruiting",
                *([f"sort_array({conditions}) AS conditions"] if by_condition else []),
                "coalesce(sex, 'ALL') AS for_sex",
                f"{_bits(['requires_diabetes'])} AS required",
                f"{_bits(EXCLUSION_FLAG_BY_HISTORY.values())} AS barred",
                "min_bmi",
                "max_bmi",
                "min_age_years",
                "max_age_years",
            )
        )
        self._grid = Grid(bounds, KEY, patients, **_SCALES)
        self._bmi, self._age = self._grid.axes.values()
        self._studies = checkpoint(self._grid.spans)

    def count_studies(self, patients: DataFrame) -> DataFrame:
        """Count each patient's matching ``studies`` and the ``recruiting_studies`` among them."""
        aggs = (
            "sum(studies) AS studies",
            "sum(recruiting_studies) AS recruiting_studies",
        )
        study_counts = self._studies.selectExpr(
            "*", "1 AS studies", "int(recruiting) AS recruiting_studies"
        )
        patient_totals = self._gather(
            patients, self._per_box(study_counts, *aggs), *aggs
        )
        return patient_totals.selectExpr(
            "patient_id", "studies", "recruiting_studies"
        ).fillna(0)

    def shortlists(self, patients: DataFrame, k: int) -> DataFrame:
        """Return each patient's top ``k`` matching studies by enrollment, with the rank in ``place``."""
        per_rule = top_k_per_key(
            self._per_condition(self._studies), self._rule, _RANKING_ORDER, k
        ).drop("place")
        per_box = checkpoint(
            top_k_per_key(self._rule_boxes(per_rule), self._box, _RANKING_ORDER, k)
        )
        # The collected list is bounded: at most k candidates from each of the cell's few boxes.
        top_k_agg = (
            f"slice(sort_array(collect_list({_CANDIDATE_STRUCT})), 1, {k:d}) AS best"
        )
        return (
            self._gather(patients, per_box, top_k_agg)
            .selectExpr("patient_id", "posexplode(best) AS (before, offer)")
            .selectExpr(
                "patient_id", "before + 1 AS place", f"offer.{KEY}", "offer.enrollment"
            )
        )

    def best_matches(self, patients: DataFrame) -> DataFrame:
        """Return each patient's number of matching ``candidates`` and the one with the largest enrollment.

        The per-box aggregates are cached, so repeated calls are cheap.
        """
        return self._gather(
            patients, self._best_per_box, *_BEST_CANDIDATE_AGGS
        ).selectExpr(
            "patient_id",
            "asked_at",
            "coalesce(candidates, 0) AS candidates",
            f"best.{KEY} AS best_{KEY}",
        )

    def count_patients(
        self, patients: DataFrame, waived_criteria: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Count matching patients per study, with one column per entry of ``waived_criteria``.

        Each entry lists the criteria to ignore: any of ``bmi``, ``age``, ``sex`` and ``history``.
        """
        waiver_overrides = {
            "bmi": {"bmi_span": self._bmi.everything},
            "age": {"age_span": self._age.everything},
            "sex": {"for_sex": "'ALL'"},
            "history": {"required": "0", "barred": "0"},
        }

        def relax_rule(criteria: Sequence[str]) -> dict[str, str]:
            overrides = {
                name: value
                for criterion in criteria
                for name, value in waiver_overrides[criterion].items()
            }
            return {name: overrides.get(name, name) for name in self._rule}

        stages = sql.rows(
            sql.struct(stage=literal(name), **relax_rule(criteria))
            for name, criteria in waived_criteria.items()
        )
        studies = self._per_condition(self._studies)
        rules = (
            studies.selectExpr(*self._rule)
            .distinct()
            .selectExpr(f"{sql.struct(*self._rule)} AS rule", stages)
        )
        per_rule = (
            self._join_boxes(
                self._rule_boxes(rules),
                self._patients_per_box(self._count_cells(patients)),
                _SPANS,
            )
            .groupBy("rule")
            .agg(
                *to_columns(
                    *(
                        f"sum(if(stage = '{name}', patients, 0)) AS {name}"
                        for name in waived_criteria
                    )
                )
            )
            .selectExpr("rule.*", *waived_criteria)
        )
        return (
            join_aggregate(studies, per_rule, self._rule)
            .groupBy(KEY)
            .agg(
                *to_columns(
                    *(f"coalesce(sum({name}), 0) AS {name}" for name in waived_criteria)
                )
            )
        )

    def count_rivals(self) -> DataFrame:
        """Per study and condition, count ``peers`` with that condition, ``rivals`` among them, and rival enrollment.

        Two studies are rivals if they overlap in BMI, age and sex, unless one requires diabetes and the other
        excludes it. Like patients, rivals are aggregated per box rather than joined pairwise. The index must be
        built with ``by_condition``.
        """
        # Only diabetes history matters here: 1 if required, 2 if excluded. Age spans are not decomposed into nodes.
        studies = (
            self._per_condition(self._studies)
            .filter("condition IS NOT NULL")
            .selectExpr(
                "*",
                "required + 2 * (barred & 1) AS history",
                "age_span AS age_node",
                "coalesce(enrollment, 0) AS size",
            )
        )
        profile_keys = ["condition", "for_sex", "history", "bmi_span", "age_node"]
        is_satisfiable = "history < 3 AND bmi_span.first <= bmi_span.last AND age_span.first <= age_span.last"
        profile_aggs = to_columns("count(*) AS rivals", "sum(size) AS rival_enrollment")
        profiles = checkpoint(
            studies.filter(is_satisfiable).groupBy(*profile_keys).agg(*profile_aggs)
        )

        query_nodes = self._bmi.meeting_points("bmi_span", is_asking=True)
        queries = _repartition_for_fanout(profiles.select(*profile_keys)).selectExpr(
            "*", f"explode({query_nodes}) AS bmi_node"
        )
        overlaps = self._join_boxes(queries, self._rivals_per_box(profiles), "bmi_span")
        with_rivals = join_evenly(
            studies,
            checkpoint(
                overlaps.groupBy(*profile_keys).agg(*to_columns(*_COMPETITION_AGGS))
            ),
            profile_keys,
            KEY,
        )
        return join_evenly(
            with_rivals,
            checkpoint(studies.groupBy("condition").count()),
            ["condition"],
            KEY,
        ).selectExpr(
            KEY,
            "condition",
            "count - 1 AS peers",
            "coalesce(rivals - 1, 0) AS rivals",
            "coalesce(rival_enrollment - size, 0) AS rival_enrollment",
        )

    def _rivals_per_box(self, profiles: DataFrame) -> DataFrame:
        """Aggregate the rivals at each of a study's BMI nodes, given its sex, history and age span.

        Decomposing age spans into nodes as well would multiply the row count. Instead, overlaps with a span are the
        difference of two running totals: spans that start by its end, minus spans that end before its start. Each
        window covers only the distinct age spans per condition and BMI node, however many studies share them.
        """
        query_nodes, indexed_nodes = (
            self._bmi.meeting_points("bmi_span", is_query) for is_query in (True, False)
        )
        # Both shuffles precede an explode, and the subsequent grouping reuses their partitioning.
        boxes = (
            profiles.repartition(
                get_shuffle_partitions(profiles),
                "condition",
                "for_sex",
                "history",
                "age_node",
            )
            .selectExpr("*", "explode(array(true, false)) AS is_asking")
            .selectExpr(
                "*",
                f"explode(if(is_asking, {query_nodes}, {indexed_nodes})) AS bmi_node",
            )
            .groupBy(*self._box, "is_asking")
            .agg(
                *to_columns(
                    *(
                        f"sum(if(is_asking, 0, {name})) AS {name}"
                        for name in _COMPETITION_COLUMNS
                    )
                )
            )
            .repartition(get_shuffle_partitions(profiles), "condition", "bmi_node")
        )
        sex_keys = """CASE
            WHEN NOT is_asking THEN array('any', '=' || for_sex)
            WHEN for_sex = 'ALL' THEN array('any')
            ELSE array('=ALL', '=' || for_sex)
        END"""
        history_keys = "if(is_asking, if(history = 0, array(0, 1, 2), array(0, history)), array(history))"
        start_event = sql.struct(
            sign="1", age="if(is_asking, age_node.last, age_node.first)"
        )
        end_event = sql.struct(
            sign="-1", age="if(is_asking, age_node.first, age_node.last + 1)"
        )
        running_window = "OVER (PARTITION BY condition, bmi_node, rival_sex, rival_history, sign ORDER BY age)"
        return checkpoint(
            boxes.selectExpr("*", f"explode({sex_keys}) AS rival_sex")
            .selectExpr("*", f"explode({history_keys}) AS rival_history")
            .selectExpr("*", sql.rows([start_event, end_event]))
            .selectExpr(
                *self._box,
                "is_asking",
                *(
                    f"sign * sum({name}) {running_window} AS {name}"
                    for name in _COMPETITION_COLUMNS
                ),
            )
            .filter("is_asking")
            .groupBy(*self._box)
            .agg(*to_columns(*_COMPETITION_AGGS))
            .filter("rivals > 0")
        )

    def covering_portfolio(self, patients: DataFrame, size: int) -> DataFrame:
        """Greedily select up to ``size`` studies, each matching the most patients not yet covered."""
        profile_keys = [
            "conditions" if name == "condition" else name for name in self._rule
        ]
        deduplicated = self._studies.groupBy(*profile_keys).agg(
            *to_columns(f"min({KEY}) AS {KEY}")
        )
        candidates = checkpoint(
            deduplicated.selectExpr(
                "*", "monotonically_increasing_id() AS contender", "0L AS gain"
            )
        )
        selected = list(
            islice(
                self._greedy_picks(candidates, checkpoint(self._count_cells(patients))),
                size,
            )
        )
        schema = (
            f"round_no int, {KEY} string, new_patients bigint, covered_patients bigint"
        )
        return create_small_dataframe(patients.sparkSession, selected, schema)

    def _greedy_picks(
        self, candidates: DataFrame, uncovered_cells: DataFrame
    ) -> Iterator[tuple]:
        """Yield studies in greedy maximum-coverage order, updating marginal gains incrementally.

        All patients are counted once, and each round subtracts the newly covered ones from the other studies'
        gains. A cell is therefore expanded into boxes at most twice, regardless of the number of rounds.
        """
        candidates = self._add_gains(candidates, uncovered_cells)
        covered_count = 0
        for round_no in count(1):
            best = candidates.orderBy(*to_columns("-gain", KEY)).first()
            if best is None:
                return
            covered_count += best.gain
            yield round_no, best[KEY], best.gain, covered_count
            cell_deltas = uncovered_cells.filter(self._fits(best)).selectExpr(
                *self._cell, "-count AS count"
            )
            candidates = self._add_gains(
                candidates, cell_deltas, affected=self._overlaps(best)
            )
            uncovered_cells = uncovered_cells.filter(f"NOT {self._fits(best)}")

    def _add_gains(
        self, candidates: DataFrame, cells: DataFrame, affected: str = "true"
    ) -> DataFrame:
        """Add the counts of matching cells to each ``affected`` study's ``gain``, and drop studies with no gain."""
        rules = self._per_condition(candidates.filter(affected)).select(
            "contender", *self._rule
        )
        candidate_boxes = self._rule_boxes(rules).select("contender", *self._box)
        gain_deltas = (
            self._join_boxes(
                candidate_boxes, self._patients_per_box(cells), "contender"
            )
            .groupBy("contender")
            .agg(*to_columns("sum(patients) AS change"))
        )
        with_deltas = candidates.join(gain_deltas.hint("merge"), "contender", "left")
        updated = with_deltas.selectExpr(
            "* EXCEPT (gain, change)", "gain + coalesce(change, 0) AS gain"
        )
        return checkpoint(updated.filter("gain > 0"))

    def _per_condition(self, studies: DataFrame) -> DataFrame:
        if not self._condition:
            return studies
        return studies.selectExpr(
            "* EXCEPT (conditions)", "explode_outer(conditions) AS condition"
        )

    def _in_cells(self, patients: DataFrame) -> DataFrame:
        return self._grid.with_slots(patients, "patient_id").selectExpr(
            "patient_id",
            "asked_at",
            f"{normalize_name('main_condition')} AS condition",
            "coalesce(sex, 'ALL') AS sex",
            f"{_bits(EXCLUSION_FLAG_BY_HISTORY)} AS history",
            "bmi_slot",
            "age_slot",
        )

    def _count_cells(self, patients: DataFrame) -> DataFrame:
        return self._in_cells(patients).groupBy(*self._cell).count()

    def _patients_per_box(self, cells: DataFrame) -> DataFrame:
        return checkpoint(
            self._cell_boxes(cells)
            .groupBy(*self._box)
            .agg(*to_columns("sum(count) AS patients"))
        )

    def _rule_boxes(self, rules: DataFrame) -> DataFrame:
        return (
            _repartition_for_fanout(rules)
            .selectExpr("*", f"{self._age.cover('age_span')} AS age_nodes")
            .selectExpr("*", f"explode({self._bmi.cover('bmi_span')}) AS bmi_node")
            .selectExpr("* EXCEPT (age_nodes)", "explode(age_nodes) AS age_node")
            .selectExpr(
                "*",
                f"explode(sequence(0, {2 ** len(EXCLUSION_FLAG_BY_HISTORY) - 1})) AS history",
            )
            .filter("history & required = required AND history & barred = 0")
        )

    def _cell_boxes(self, cells: DataFrame) -> DataFrame:
        return (
            _repartition_for_fanout(cells)
            .selectExpr("*", "explode(array_distinct(array('ALL', sex))) AS for_sex")
            .selectExpr("*", f"explode({self._bmi.path('bmi_slot')}) AS bmi_node")
            .selectExpr("*", f"explode({self._age.path('age_slot')}) AS age_node")
        )

    def _join_boxes(
        self, boxes: DataFrame, per_box: DataFrame, spread_by: str
    ) -> DataFrame:
        """Join to a materialized table on the box key. The key is skewed: boxes near the root match most rows."""
        return join_evenly(boxes, per_box, self._box, spread_by, "inner")

    def _per_box(self, studies: DataFrame, *aggs: str) -> DataFrame:
        """Aggregate studies by rule and then by box, applying the same aggregates at both levels."""
        rules = (
            self._per_condition(studies).groupBy(*self._rule).agg(*to_columns(*aggs))
        )
        return checkpoint(
            self._rule_boxes(rules).groupBy(*self._box).agg(*to_columns(*aggs))
        )

    @cached_property
    def _best_per_box(self) -> DataFrame:
        candidates = self._studies.selectExpr(
            "*", "1 AS candidates", f"{_CANDIDATE_STRUCT} AS best"
        )
        return self._per_box(candidates, *_BEST_CANDIDATE_AGGS)

    def _gather(self, patients: DataFrame, per_box: DataFrame, *aggs: str) -> DataFrame:
        """Join each patient to the aggregates over their boxes' rows, computed once per cell."""
        patient_cells = self._in_cells(patients)
        matches = self._join_boxes(
            self._cell_boxes(patient_cells.selectExpr(*self._cell).distinct()),
            per_box,
            _SLOTS,
        )
        return join_aggregate(
            patient_cells,
            matches.groupBy(*self._cell).agg(*to_columns(*aggs)),
            self._cell,
        )

    def _fits(self, study: Row) -> str:
        """Build a SQL predicate for the cells that match ``study``."""
        return sql.all_of(
            [
                *(
                    f"array_contains({literal(study.conditions)}, {name})"
                    for name in self._condition
                ),
                f"{literal(study.for_sex)} IN ('ALL', sex)",
                f"history & {study.required} = {study.required} AND history & {study.barred} = 0",
                f"bmi_slot BETWEEN {study.bmi_span.first} AND {study.bmi_span.last}",
                f"age_slot BETWEEN {study.age_span.first} AND {study.age_span.last}",
            ]
        )

    def _overlaps(self, study: Row) -> str:
        """Build a conservative SQL predicate that holds for every study that could share a patient with ``study``."""
        return sql.all_of(
            [
                *(
                    f"arrays_overlap(conditions, {literal(study.conditions)})"
                    for _ in self._condition
                ),
                f"bmi_span.first <= {study.bmi_span.last} AND bmi_span.last >= {study.bmi_span.first}",
                f"age_span.first <= {study.age_span.last} AND age_span.last >= {study.age_span.first}",
            ]
        )
