"""Queries that run each corpus operator on its full input table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyfacts.llm import (
    chat,
    collocations,
    decontamination,
    exact_dedup,
    importance,
    line_dedup,
    packing,
    simhash,
    suffix_dedup,
    text_scoring,
    token_files,
    toxicity,
    warc,
)
from studyfacts.llm.tables import read_table
from studyfacts.llm.tokenizing import BroadcastTokenizer
from studyfacts.scratch import new_folder

# Predicates for the documents held out from each model's training set for evaluation.
_IS_SCORING_HOLDOUT = "crc32(string(doc_id)) % 10 <=> 0"
_IS_TOXICITY_HOLDOUT = "crc32(string(doc_id)) % 4 <=> 2"

# DuckDB reference implementations of some of the queries, used to validate their results independently.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        max(page_id) OVER (PARTITION BY payload) AS largest,
        if(payload_bytes >= 1000 AND largest > page_id, largest, NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY squeezed) AS group_size,
    row_number() OVER best_first = 1 AS kept, sha256(squeezed) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed FROM documents)
WINDOW best_first AS (PARTITION BY squeezed ORDER BY length(coalesce(text, '')) DESC, doc_id NULLS LAST)
"""
TARGETED_SAMPLE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, text, false AS is_target FROM documents
    UNION ALL SELECT NULL, NULL, text, true FROM benchmark
), words AS (
    SELECT row_no, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
), buckets AS (
    -- CRC-32, a bit at a time: each byte enters with the first of its eight steps.
    SELECT word, xor(4294967295, list_reduce(
        [if(step % 8 = 0, ('0x' || substr(hex(word), step // 4 + 1, 2))::BIGINT, 0)
            FOR step IN range(8 * strlen(word))],
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words)
), counts AS (
    SELECT bucket, count(*) FILTER (is_target) AS t, count(*) FILTER (NOT is_target) AS s
    FROM words JOIN buckets USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1)::DOUBLE * (sum(s) OVER () + 10000) / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))
    )) AS gain
    FROM counts
), weights AS (
    SELECT row_no, count(*) AS n, floor(sum(gain) / count(*))::BIGINT AS mean
    FROM words JOIN buckets USING (word) JOIN gains USING (bucket) GROUP BY row_no
), scores AS (
    SELECT doc_id, coalesce(n, 0) AS n_features, coalesce(mean, 0) AS weight, weight + floor(-1000 * ln(-ln(
        (('0x' || left(sha256(concat('2024:', doc_id)), 8))::BIGINT + 0.5::DOUBLE) / 4294967296
    )))::BIGINT AS score
    FROM texts LEFT JOIN weights USING (row_no) WHERE NOT is_target
)
SELECT doc_id, n_features, weight, score,
    if(n_features >= 20 AND place <= 10 * eligible // 100, place, NULL) AS rank, n_features AS n_words
FROM (
    SELECT *, count(*) FILTER (n_features >= 20) OVER () AS eligible,
        row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id NULLS LAST, n_features) AS place
    FROM scores
)
"""
TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM (SELECT *, generate_subscripts(words, 1) AS start FROM pieces))
    WHERE start + size - 1 <= len(words) GROUP BY 1, 2 HAVING count(*) >= 30
), inside AS (
    SELECT lang, f, unnest(if(len(words) = 3, [words[1:2], words[2:3]],
        [words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]])) AS part
    FROM counts WHERE len(words) > 2
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut FROM counts
    WHERE NOT EXISTS (FROM inside WHERE lang = counts.lang AND part = counts.words AND 100 * f >= 80 * counts.f)
), scores AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, cuts.f AS a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scores JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT row_no, doc_id, generate_subscripts(each, 1) AS place, unnest(each) AS line
    FROM (SELECT row_number() OVER () AS row_no, doc_id, split(coalesce(text, ''), chr(10)) AS each FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND holders >= 3 AND doc_id IS DISTINCT FROM keeper AS is_lost
    FROM keyed JOIN (SELECT key, count(DISTINCT [doc_id]) AS holders, max(doc_id) AS keeper FROM keyed GROUP BY key)
    USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_lost) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_lost), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to a new ``folder``, then read them back and return each record's metadata."""
    folder = folder or new_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    is_revisit = "headers['warc-type'] = 'revisit'"
    return warc.read_archives(spark, folder).selectExpr(
        warc.extract_page_id("headers['warc-record-id']") + " AS page_id",
        f"if({is_revisit}, bigint(http_headers['content-length']), length(payload)) AS payload_bytes",
        "payload_digest",
        "headers['warc-type'] AS record_type",
        warc.extract_page_id("headers['warc-refers-to']") + " AS refers_to",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates and identify the document to keep in each group."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster id."""
    marked_df = simhash.mark_near_duplicates(read_table(spark, data_dir, "documents"))
    return marked_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different names and numbers."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contaminated(documents_df, benchmark_df)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 90% of the corpus."""
    documents_df = read_table(spark, data_dir, "documents")
    scored_df = text_scoring.score_texts(
        documents_df, documents_df.filter(f"NOT {_IS_SCORING_HOLDOUT}")
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return scored_df.selectExpr(
        "doc_id", f"{_IS_SCORING_HOLDOUT} AS held_out", *metric_columns
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text with a loss mask, splitting very long ones into sections."""
    return chat.format_chats(
        chat.with_text_parts(read_table(spark, data_dir, "conversations"))
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on 75% of the labels."""
    documents_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train(documents_df, labels_df.filter(f"NOT {_IS_TOXICITY_HOLDOUT}"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored_df = toxicity.classify(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.selectExpr(
        "doc_id", f"{_IS_TOXICITY_HOLDOUT} AS held_out", "* EXCEPT (doc_id)"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document, and summarize the result per document."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to a new ``folder``, then read them back and summarize each document."""
    folder = folder or new_folder(spark)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        BroadcastTokenizer(spark, tokenizer),
    )
    tokens_df = token_files.read_token_files(spark, folder)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def batch_plan(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all tokens into training batches with minimal padding, and summarize each sequence."""
    batches = packing.padded_batches(
        read_table(spark, data_dir, "documents"), BroadcastTokenizer(spark, tokenizer)
    )
    return packing.describe_batches(batches)


def targeted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by their word-level similarity to the benchmark, and draw a 10% importance sample."""
    return importance.resample(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, ranked by association score."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents from all but one of them, and summarize the result per document."""
    deduplicated_df = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
