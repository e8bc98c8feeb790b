"""Word counts over lines of text.

Tokens are split on the single space character: ``word_count`` and the
streaming counts use the Java ``String.split`` rule (trailing empty tokens
dropped), ``word_count_sql`` uses SQL ``split`` (all tokens kept).  Counting
is a ``groupBy`` with map-side partial counts, so a very frequent word does
not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowyard.functions.text import composed, explode_tokens, terms
from flowyard.operators.ranking import top_n_per_group
from flowyard.session import fresh_path
from flowyard.sources.tables import read_table, store

COMMON_TERMS = 10_000  # at most this many terms are broadcast


def word_counts(lines: DataFrame, line_col: str = "line", keep_trailing: bool = False) -> DataFrame:
    """(word, count) for every distinct token of ``line_col``."""
    words = explode_tokens(lines.select(line_col), line_col, "word", " ", keep_trailing)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_sorted_counts(counts: DataFrame, target: str) -> None:
    """Writes counts most frequent first; part files follow the sort order."""
    counts.orderBy(F.desc("count"), F.asc("word")).write.mode("overwrite").parquet(target)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of all prose lines, most frequent first (ties by word).

    The sorted counts are written to a folder and returned from there.
    """
    counts = word_counts(read_table(spark, data_dir, "prose_lines"))
    target = fresh_path(spark, "word_count")
    write_sorted_counts(counts, target)
    return spark.read.parquet(target).orderBy(F.desc("count"), F.asc("word"))


# Tokens by the Java split rule: an empty line is one empty token, a line of
# spaces only has none, trailing empty tokens are dropped.
WORD_COUNT_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks,
         doc_name
  FROM prose_lines)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w
"""


def term_weights(lines: DataFrame) -> DataFrame:
    """(doc_name, term, tf, df, score) for the terms of (doc_name, line) that some document lacks.

    ``tf`` counts a term in its document, ``df`` the documents with it; the score is
    ``tf * ln(documents / df)``, to six decimals.  Only lines with characters
    beyond ASCII go through Python, to be composed.
    """
    plain = F.col("line").rlike(r"\A[\x00-\x7F]*\z")
    texts = lines.where(plain).select("doc_name", "line") \
        .unionByName(lines.where(~plain).select("doc_name", composed("line").alias("line")))
    counts = store(texts.select("doc_name", F.explode(terms("line")).alias("term"))
                   .groupBy("doc_name", "term").agg(F.count(F.lit(1)).alias("tf")), "note_keywords")
    spread = store(counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "note_keywords")
    documents = lines.select("doc_name").distinct().count()
    spread = spread.where(F.col("df") < documents)

    # A term of very many documents comes to its counts; the others meet theirs in a shuffle.
    common = F.col("df") > max(1000, (spread.agg(F.sum("df")).first()[0] or 0) // COMMON_TERMS)
    rare = counts.join(F.broadcast(spread.where(common).select("term")), "term", "left_anti").join(spread.where(~common), "term")
    weighed = counts.join(F.broadcast(spread.where(common)), "term").unionByName(rare)
    return weighed.withColumn("score", F.round(F.col("tf") * F.log(F.lit(float(documents)) / F.col("df")), 6))


def note_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` terms of each text file that tell most about it; ties by term."""
    weights = term_weights(read_table(spark, data_dir, "prose_lines"))
    ranked = top_n_per_group(weights, ["doc_name"], [F.desc("score"), F.asc("term")], n)
    return ranked.select("doc_name", "rank", "term", "tf", "df", "score")


def word_count_sql(spark: SparkSession, data_dir: str, view: str = "prose_lines_view") -> DataFrame:
    """Word counts written in SQL over a named view of the lines, unsorted.

    Every token is kept, trailing empty ones included (SQL ``split``).
    """
    read_table(spark, data_dir, "prose_lines").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT word, count(1) AS count "
        f"FROM (SELECT explode(split(line, ' ', -1)) AS word FROM {view}) GROUP BY word")


WORD_COUNT_SQL_SQL = """
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS w FROM prose_lines) GROUP BY w
"""


def per_file_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts within each file; nothing carries over between files."""
    lines = read_table(spark, data_dir, "prose_lines").select("doc_name", "line")
    words = explode_tokens(lines, "line", "word")
    return words.groupBy("doc_name", "word").agg(F.count(F.lit(1)).alias("count"))


PER_FILE_WORD_COUNTS_SQL = """
WITH t AS (
  SELECT doc_name,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM prose_lines)
SELECT doc_name, w AS word, count(*) AS count
FROM (SELECT doc_name, unnest(toks) AS w FROM t) GROUP BY doc_name, w
"""


def per_batch_word_counts_writer(path: str):
    """``foreachBatch`` function counting words within each micro-batch.

    Nothing carries over between batches: each batch's (doc_name, word,
    count) rows are written to ``path/batch_id=N`` (overwritten if the
    batch runs again).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        words = explode_tokens(batch.select("doc_name", "line"), "line", "word")
        words.groupBy("doc_name", "word").agg(F.count(F.lit(1)).alias("count")) \
            .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write
