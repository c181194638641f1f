"""Secrets left in texts, found by pattern and confirmed by a random forest.

Words long enough to hold a key and with a digit in them are candidates, and so
is every word that is assigned to the name of a credential; most are harmless
(addresses, numbers, file names).  A random forest tells them
apart by what the value looks like - length, characters and the changes
between their kinds, how much of it common letter groups cover, whether it is
part of a path or address - and by the words beside it.  All of it runs as
DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.sources.storage import saved

LEAST_LENGTH = 12         # characters of a candidate word that no credential name is before
LABELLED_FINDINGS = 20_000  # findings that the forest is trained on, at most about
COMMON_GROUPS = 300       # three-letter groups that count as ordinary language
TREES, DEPTH = 30, 6
MASK = "[secret]"

# names of settings that hold credentials, and of values that only look like them
CREDENTIAL = r"(?i)pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|private.?key|auth|credential|bearer"
# such a name and the mark that assigns a value to it, at the end of the words before
ASSIGNING = rf"""({CREDENTIAL})[^\s=:]*\s?(=|:|:=|=>)$"""
FINGERPRINT = r"(?i)sha\d*|md5|commit|checksum|digest|etag|uuid|guid|isbn|revision"
# formats that issuers give to their keys: cloud access keys, code hosting, chat, payment
ISSUED = r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-[A-Za-z0-9-]{10,}$|^[sr]k_(live|test)_[A-Za-z0-9]{16,}$"
ISSUED_START = r"(AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10}|[sr]k_(live|test)_[A-Za-z0-9]{16}"
KEY_BLOCK = r"(?s)-----BEGIN [A-Z ]*PRIVATE KEY-----(.*?)(-----END|\z)"
# a name at the beginning of a word, with the mark after it
NAME = r"""["'({\[<]*([A-Za-z][A-Za-z0-9_.-]{1,40})["']?[=:]"""
ADDRESS = r"@[^@]*\.|://|^www\.|\.[a-z]{2,4}(/|$)"

FEATURES = ["length", "digits", "capitals", "changes", "hexadecimal", "covered", "path", "address", "named", "fingerprint", "assigned", "issued", "inside"]


def candidates(docs: DataFrame) -> DataFrame:
    """Words that may hold a secret: row_key, doc_id, position (of the word, from 0), value, name, before and inside.

    ``value`` is the word without quotes, brackets and a leading ``name=``;
    ``before`` has the two preceding words; ``inside`` tells whether the word is
    part of a private key block.  A null or empty text has none.
    """
    row_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    # each word beside its place and the two words before it
    words = F.split("text", r"[\x20\x09-\x0D]+")
    beside = F.arrays_zip(words.alias("word"), F.sequence(F.lit(0), F.size(words)).alias("position"),
                          F.concat(F.array(F.lit("")), words).alias("last"),
                          F.concat(F.array(F.lit(""), F.lit("")), words).alias("second"))
    before = lambda w: F.concat_ws(" ", w["second"], w["last"])
    lines = F.filter(F.flatten(F.transform(F.regexp_extract_all("text", F.lit(KEY_BLOCK), F.lit(1)), lambda b: F.split(b, r"\s+"))),
                     lambda line: line.rlike("^[A-Za-z0-9+/=]+$"))
    lines = F.when(F.col("text").contains("PRIVATE KEY-----"), lines).otherwise(F.array().cast("array<string>"))
    # a key in one line has its line ends written out
    inside = lambda w: F.array_contains("lines", w["word"]) | w["word"].rlike(r"^KEY-----\\")
    likely = F.filter(beside, lambda w: (F.length(w["word"]) >= LEAST_LENGTH) & w["word"].rlike("[0-9]")
                      | w["word"].rlike(f"^{NAME}.") & w["word"].rlike(CREDENTIAL) | w["last"].rlike("[=:>]$") & before(w).rlike(ASSIGNING)
                      | w["word"].rlike(ISSUED_START) | inside(w))
    found = (docs.filter(F.col("text").rlike(f"[0-9]|{ISSUED_START}|{CREDENTIAL}")).select("doc_id", "text", row_key.alias("row_key"), lines.alias("lines"))
             .select("doc_id", "row_key", "lines", F.explode(likely).alias("w"))
             .select("doc_id", "row_key", "w.position", "w.word", before(F.col("w")).alias("before"), inside(F.col("w")).alias("inside")))
    name = F.regexp_extract("word", f"^{NAME}", 1)
    bare = F.regexp_replace("word", f"^{NAME}+(?!//)", "")
    value = F.regexp_replace(bare, r"^[^A-Za-z0-9+/_-]+|[^A-Za-z0-9+/=_-]+$", "")
    # an assigned value may have any characters: it ends with its quotes, or else before closing marks
    whole = F.coalesce(F.nullif(F.regexp_extract(bare, r"""^(["'])(.+?)\1""", 2), F.lit("")),
                       F.regexp_replace(bare, r"""^["'({\[<]+|["')}\]>,;.]+$""", ""))
    found = found.select("doc_id", "row_key", "position", "before", "inside", name.alias("name"), value.alias("value"), whole.alias("whole"))
    return found.withColumn("value", F.when(assigned(), F.col("whole")).otherwise(F.col("value"))).drop("whole").filter(
        (F.length("value") >= LEAST_LENGTH) & F.col("value").rlike("[0-9]") | F.col("value").rlike(ISSUED)
        | (assigned() | F.col("inside")) & (F.col("value") != ""))


def assigned() -> Column:
    """Whether the value of a finding is assigned to the name of a credential."""
    return F.col("name").rlike(CREDENTIAL) | (F.col("name") == "") & F.col("before").rlike(ASSIGNING)


def common_groups(docs: DataFrame) -> list[str]:
    """The most frequent three-letter groups in the words of all texts."""
    words = docs.select(
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    groups = words.groupBy("word").count().select("count", F.explode(F.expr(
        "transform(sequence(1, length(word) - 2), i -> substring(word, i, 3))")).alias("letters"))
    top = groups.groupBy("letters").agg(F.sum("count").alias("n")).filter("n > 1").orderBy(F.desc("n"), "letters").limit(COMMON_GROUPS)
    return [r.letters for r in top.collect()]


def described(found: DataFrame, common: list[str]) -> DataFrame:
    """Add the forest's features to candidates; without a column ``inside`` none is part of a key block."""
    if "inside" not in found.columns:
        found = found.withColumn("inside", F.lit(False))
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / F.length("value")
    near = F.concat_ws(" ", "before", "name")
    covered = F.regexp_count(F.lower("value"), F.lit("|".join(common) or r"\z.")) * 3 / F.length("value")
    number: dict[str, Column] = {
        "length": F.length("value"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "changes": share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"),
        "hexadecimal": F.col("value").rlike("^[0-9a-fA-F]+$"), "covered": covered, "path": share("[/.\\\\]"),
        "address": F.col("value").rlike(ADDRESS), "named": near.rlike(CREDENTIAL), "fingerprint": near.rlike(FINGERPRINT),
        "assigned": assigned(),
        "issued": F.col("value").rlike(ISSUED), "inside": F.col("inside")}
    return found.withColumns({k: c.cast("double") for k, c in number.items()})


def labelled(found: DataFrame) -> DataFrame:
    """Label candidates that a rule can settle (1: secret, 0: harmless) and leave out the others."""
    random = (F.col("digits") > 0.15) & (F.col("changes") > 0.1) & (F.col("address") == 0)
    # a password has no need of digits, but is no number, no setting and no short or common word
    chosen = (F.col("assigned") == 1) & (F.col("address") == 0) & (F.col("digits") < 1) & (
        (F.col("length") >= LEAST_LENGTH) | (F.col("length") >= 6) & ((F.col("covered") <= 0.5) | (F.col("digits") > 0)))
    label = (F.when((F.col("issued") == 1) | (F.col("inside") == 1), 1.0)
             .when(chosen & (F.col("fingerprint") == 0), 1.0)
             .when((F.col("named") == 1) & (F.col("fingerprint") == 0) & random, 1.0)
             .when((F.col("address") == 1) | (F.col("covered") > 0.5) | (F.col("fingerprint") == 1) & (F.col("named") == 0)
                   | (F.col("named") == 0) & ~random, 0.0))
    return found.withColumn("label", label).filter("label is not null")


def training_sample(findings: DataFrame) -> DataFrame:
    """Distinct values of each ``label``, about LABELLED_FINDINGS in all: every secret while they fill no more than half.

    Both labels weigh the same in total (column ``weight``), so that rare secrets count.
    """
    kinds = {r.label: r.n for r in findings.groupBy("label").agg(F.approx_count_distinct("value", 0.02).alias("n")).collect()}
    secrets = min(kinds.get(1.0, 0), max(LABELLED_FINDINGS // 2, LABELLED_FINDINGS - kinds.get(0.0, 0)))
    limit = F.lit(0)
    for label, wanted in ((1.0, secrets), (0.0, LABELLED_FINDINGS - secrets)):
        rate = min(1.0, wanted / max(kinds.get(label, 0), 1))
        limit = F.when(F.col("label") == label, int(1_000_000 * rate)).otherwise(limit)
    drawn = saved(findings.filter(F.pmod(F.xxhash64("value"), F.lit(1_000_000)) < limit)
                  .groupBy("label", "value").agg(F.min(F.struct(*FEATURES)).alias("f")).select("label", "f.*"), "findings")
    counts = drawn.groupBy("label").count().withColumn("weight", F.lit(1.0) / F.col("count")).select("label", "weight")
    total = drawn.count()
    return drawn.join(F.broadcast(counts), "label").withColumn("weight", F.col("weight") * total / 2)


def train_forest(findings: DataFrame) -> PipelineModel | None:
    """Fit the forest on described findings with a ``label``; None unless both labels occur."""
    findings = training_sample(findings)
    if findings.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5, labelCol="label", featuresCol="features", weightCol="weight")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(findings)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Secrets in ``docs`` (doc_id, text): doc_id, row_key, position of the word and value.

    The forest learns from ``findings``: columns value, before, name and label.
    Without them it learns from candidates of ``docs`` that a rule can settle.
    Keys in an issued format and the lines of private keys are secrets whatever it says.
    Where there is only one kind of label to learn from, that rule decides.
    """
    docs = docs.select("doc_id", "text")
    common = common_groups(docs)
    found = saved(described(candidates(docs), common), "candidates")
    model = train_forest(labelled(found) if findings is None else described(findings, common))
    if model is None:
        return labelled(found).filter("label = 1").select("doc_id", "row_key", "position", "value")
    return model.transform(found).filter("prediction = 1 or issued = 1 or inside = 1").select("doc_id", "row_key", "position", "value")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in its text replaced by a mark; all rows and columns stay."""
    secrets = find_secrets(docs).groupBy("row_key").agg(F.sort_array(F.collect_set("value"), asc=False).alias("secrets"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    # one pass over the text; a value of a few letters may be a common word, which is only masked where it is assigned
    # or ends a key
    quoted = lambda secret: F.concat(
        F.when(secret.rlike(r"^\p{L}{1,15}$"), r"""(?<=[=:>]\s{0,9}["'({\[<]{0,3}|[A-Za-z0-9+/]{60}\s{1,9})""").otherwise(r"(?<![A-Za-z0-9])"),
        F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    clean = F.regexp_replace("row.text", F.array_join(F.transform("secrets", quoted), "|"), F.lit(MASK))
    return rows.join(secrets, F.col("key") == F.col("row_key"), "left").select(
        *[F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(clean).alias(c) if c == "text" else F.col("row")[c].alias(c)
          for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the stored documents: doc_id, position of the word, length of the value and its SHA-256."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "position", F.length("value").alias("length"),
                        F.sha2(F.col("value").cast("binary"), 256).alias("value_sha256"))
