"""Fill-in-the-middle training texts: cut a text into prefix, middle and suffix and reorder them.

The cuts fall between lines.  Each row gets its own regular expression: one group takes the
lines of the prefix, the next those of the middle, the last the rest, so a single match both
splits and reorders the text.  The counted groups are possessive, which Java matches in a
loop, so a text of any number of lines needs no deep stack.  All work is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7


def _draw(digest: Column, n: int) -> Column:
    """The n-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * n - 7, 8), 16, 10).cast("long")


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from the output and its form alone."""
    part = F.split(output, "<[PSM]>")
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", seed: int = SEED, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Reorder every text for fill-in-the-middle training.

    Returns the id, n (lines), form, prefix_chars, middle_chars (code points) and output:
    `psm` is prefix, suffix, middle, each behind its marker; `spm` puts the suffix first.
    `percent` of the texts are reordered, `suffix_first_percent` of these as `spm`; both
    choices and the two cuts depend on `seed` and the id only, so equal ids are cut alike (by
    line numbers) and a null id counts as an empty one.  `plain` texts stay as they are, with
    null lengths: those not chosen, those that already hold a marker, and empty or null texts
    (output empty).  Other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(id_column, F.coalesce("text", F.lit("")).alias("text"),
                       F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256).alias("digest"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(LINE)).cast("long"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    cuts = [_draw(F.col("digest"), k) % (F.col("n") + 1) for k in (1, 2)]
    rows = rows.select(
        id_column, "text", "n", F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"),
        F.when((F.col("text") == "") | marked | (_draw(F.col("digest"), 3) % 100 >= percent), "plain")
        .when(_draw(F.col("digest"), 4) % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    pattern = F.format_string(rf"\A((?:{LINE}){{%d}}+)((?:{LINE}){{%d}}+)((?s:.*))", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    rows = rows.select(id_column, "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace("text", pattern, order)).alias("output"))
    after = F.when(F.col("form") == "psm", F.instr("output", SUFFIX)).when(F.col("form") == "spm", F.instr("output", MIDDLE))
    return rows.select(
        id_column, "n", "form", (after - F.instr("output", PREFIX) - len(PREFIX)).cast("long").alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.length("output") - F.instr("output", MIDDLE) - len(MIDDLE) + 1).cast("long").alias("middle_chars"),
        "output")


def reordered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reorder every document and put it back together, with digests of both texts."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
