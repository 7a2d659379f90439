"""Secrets in texts, told apart by who else has them.

Candidates are found by their form. A value that many owners have is a copied example; one
that a single owner or very few have looks like a live credential. Frequencies are taken
over the whole corpus, by a hash of each value.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountpulse.llm.storage import stored

# Kind, pattern, the group with the value, and the least length of that value.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("issued", r"(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|AIza|ya29\.)[A-Za-z0-9_-]{16,}", 0, 20),
]
ALWAYS = ("assign", "access", "hex")
# A value that more owners than this have, or more repositories, is an example.
LIVE_OWNERS = 2
LIVE_REPOSITORIES = 100


def candidates(docs: DataFrame, key: str, text: str, owner: str, repository: str) -> DataFrame:
    """(key, owner, repository, kind, rank, start, end, value) of every candidate; places count code points.

    A pattern's matches and the texts between them give each match's place as a running sum
    of lengths.
    """
    body = F.col("text")
    found = [F.struct(
        F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.lit(least).alias("least"),
        F.when(body.rlike(pattern), F.arrays_zip(
            F.transform(F.split(body, pattern), F.length).alias("gap"),
            F.transform(F.regexp_extract_all(body, F.lit(pattern), F.lit(0)), F.length).alias("size"),
            F.regexp_extract_all(body, F.lit(pattern), F.lit(group)).alias("value"))).alias("hits"))
        for rank, (kind, pattern, group, least) in enumerate(KINDS)]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(owner).cast("string").alias("owner"),
                       F.col(repository).cast("string").alias("repository"), F.col(text).alias("text"))
    of_text = ["row", "key", "owner", "repository"]
    hits = (rows.select(*of_text, F.inline(F.array(*found))).where("hits IS NOT NULL")
            .select(*of_text, "rank", "kind", "least", F.posexplode("hits").alias("i", "hit"))
            .select(*of_text, "rank", "kind", "least", "i", "hit.*").where("size IS NOT NULL"))
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "rank").orderBy("i"))
    return (hits.withColumn("end", end).where(F.length("value") >= F.col("least"))
            .select("key", "owner", "repository", "kind", "rank", (F.col("end") - F.col("size")).alias("start"), "end",
                    F.sha2("value", 256).alias("value")))


def ownership(found: DataFrame) -> DataFrame:
    """(value, repositories, owners): how widely each value is spread. All unknown ones count as one."""
    return (found.select("value", "owner", "repository").distinct()
            .groupBy("value", "owner").agg(F.count("*").alias("n"))
            .groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners")))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", repository: str | None = None,
                 live_owners: int = LIVE_OWNERS, live_repositories: int = LIVE_REPOSITORIES) -> DataFrame:
    """Every secret with its place and spread, and whether it looks ``live``.

    Assigned values, access keys and long hexadecimal strings are always returned; strings in
    the form of issued tokens only if live. NULL and empty texts have none. Rows with the same
    key each give their own secrets. Without a column for the ``repository``, every key is one.
    The texts are searched once; the few candidates are stored.
    """
    found = stored(candidates(docs, key, text, owner, repository or key), "secret-candidates")
    live = ((F.col("owners") <= live_owners) & (F.col("repositories") <= live_repositories)).alias("live")
    return (found.join(ownership(found), "value").select("*", live).drop("repository").where(F.col("kind").isin(*ALWAYS) | F.col("live"))
            .withColumnRenamed("key", key))


def masked(docs: DataFrame, secrets: DataFrame, key: str = "doc_id", text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace live secrets in the text; all rows and columns stay, and other texts are unchanged."""
    spans = (secrets.where("live").groupBy(F.col(key).alias("_key"))
             .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans")))
    body = f"`{text}`"
    rebuilt = F.expr(f"""aggregate(_spans, named_struct('done', '', 'at', 0L),
        (a, s) -> named_struct(
            'done', IF(s.start >= a.at, concat(a.done, substring({body}, int(a.at) + 1, int(s.start - a.at)), '{mask}'), a.done),
            'at', greatest(a.at, s.end)),
        a -> concat(a.done, substring({body}, int(a.at) + 1)))""")
    joined = docs.join(spans, F.col(key) == F.col("_key"), "left")
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(rebuilt)).drop("_key", "_spans")


def listed(chosen: Column) -> Column:
    """kind:start:end of the chosen spans by start, then kind, with commas between."""
    spans = F.array_sort(F.collect_list(F.when(chosen, F.struct("start", "rank", "end", "kind"))))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the number of secrets of each kind, and where they stand."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    always = F.col("kind").isin(*ALWAYS)
    spans = find_secrets(docs).groupBy("doc_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in ALWAYS),
        listed(always).alias("base"), listed(F.lit(True)).alias("spans"), F.count_if("live").alias("n_live"))
    none = F.lit(0).cast("long")
    return docs.select("doc_id").join(spans, "doc_id", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", none).alias(f"n_{kind}") for kind in ALWAYS),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
        F.coalesce("n_live", none).alias("n_live"))
