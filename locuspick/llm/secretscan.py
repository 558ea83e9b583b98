"""Find secrets in texts, and drop false positives with a random forest.

Candidates are long runs of key-like characters that hold a digit or an issuer's mark.  Each is described by its length,
the changes between kinds of characters, how much of it dictionary words cover, the path it was
found under and the words next to it.  A forest trained on labelled findings then tells secrets from
numbers, digests and names.  All of it is SQL expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuspick.session import materialize

# Keys that their issuer's mark tells from names although no digit is in them.
_MARKED = r"A[KS]IA[A-Z]{16}|(?:gh[pos]_|github_pat_|glpat-|[sr]k_live_|xox[bp]-|AIza)[A-Za-z_\-]{16}|npm_[A-Za-z]{36}|pypi-[A-Za-z_\-]{60}"
# At least 16 key-like characters in a row, one of them a digit unless an issuer's mark comes first.
# An equals sign belongs to them only as padding at the end; elsewhere it parts a name from its value.
_PADDING = r"={1,2}(?![A-Za-z0-9+/_=\-])"
CANDIDATE = (r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9]|" + _MARKED + r")"
             r"(?:[A-Za-z0-9+/_\-]{16,}+(?:" + _PADDING + r")?|[A-Za-z0-9+/_\-]{14,15}+" + _PADDING + ")")

# Characters kept of the text on either side.
NEAR_CHARS = 60

# Words that name a credential, and words that name something else that looks like one.
CREDENTIAL_WORDS = ("token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "api-key", "access_key",
                    "private_key", "client_secret", "credential", "credentials", "auth", "bearer", "key")
HARMLESS_WORDS = ("commit", "sha", "sha1", "sha256", "md5", "checksum", "digest", "hash", "uuid", "guid", "revision",
                  "example", "sample", "dummy", "placeholder", "isbn", "order", "invoice")

# Prefixes by which issuers mark their keys.
ISSUED = r"^(AKIA|ASIA|ghp_|gho_|ghs_|github_pat_|glpat-|sk_live_|rk_live_|xoxb-|xoxp-|AIza|npm_|pypi-)"

# Common words that key-like names are made of.
DICTIONARY = ("access", "account", "address", "admin", "application", "backup", "build", "cache", "client", "cluster",
              "config", "connection", "container", "content", "data", "database", "default", "deploy", "device",
              "document", "domain", "error", "event", "example", "export", "feature", "file", "folder", "group",
              "handler", "header", "image", "import", "index", "instance", "item", "library", "list", "local", "manager",
              "message", "model", "module", "name", "network", "number", "object", "option", "order", "output", "page",
              "param", "parser", "path", "process", "product", "profile", "project", "query", "record", "release",
              "report", "request", "response", "result", "sample", "schema", "server", "service", "session", "setting",
              "source", "status", "string", "system", "table", "template", "test", "thread", "time", "type", "update",
              "user", "value", "version", "view", "web", "window", "worker")

TEST_PATHS = r"(?i)(test|example|sample|fixture|mock|docs?/)"

FEATURES = ("length", "transitions", "kinds", "digit_share", "distinct_share", "hex_only", "dictionary_share", "issued",
            "credential_near", "harmless_near", "assigned", "quoted", "test_path")

# Labelled findings that the forest is fitted on, at most; the lowest hashes are taken.
MAX_LABELLED = 100_000
THRESHOLD = 0.5


def _any_word(words: tuple[str, ...]) -> str:
    return r"(?i)(^|[^A-Za-z])(" + "|".join(words) + r")([^A-Za-z]|$)"


def find_candidates(docs: DataFrame, key: str, text: str, path: str) -> DataFrame:
    """``key``, ``place`` (from 0), ``candidate``, ``before``, ``after`` and ``path`` of each candidate.

    Null and empty texts have none.  ``key`` may repeat or be null.
    """
    whole = F.col(f"`{text}`")
    pieces = docs.where(whole.rlike(CANDIDATE)).select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{path}`").cast("string").alias("path"),
        F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0)).alias("found"), F.split(whole, CANDIDATE, -1).alias("around"))
    # The text between candidates: piece i stands before candidate i and piece i + 1 after it.  The
    # candidate before may be the name that this one is assigned to.
    before = f"right(concat(coalesce(get(found, i - 1), ''), around[i]), {NEAR_CHARS})"
    each = F.expr(f"transform(found, (c, i) -> struct(i AS place, c AS candidate, {before} AS before, "
                  f"left(around[i + 1], {NEAR_CHARS}) AS after))")
    return pieces.select("key", "path", F.explode(each).alias("f")).select("key", "path", "f.*")


def describe(candidates: DataFrame) -> DataFrame:
    """Add the features of ``FEATURES`` as doubles."""
    c, before = F.col("candidate"), F.coalesce("before", F.lit(""))
    length = F.length(c)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[^A-Za-z0-9]", "-"), "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "1")
    runs = F.regexp_replace(kinds, r"(.)\1+", "$1")
    # The last few words before the candidate.
    near = F.regexp_extract(before, r"((?:\S++\s*+){0,4})$", 1)
    truth = lambda column: column.cast("double")
    return candidates.withColumns({
        "length": truth(length),
        "transitions": (F.length(runs) - 1) / length,
        "kinds": truth(F.size(F.array_distinct(F.split(runs, "")))),
        "digit_share": F.length(F.regexp_replace(c, "[^0-9]", "")) / length,
        "distinct_share": F.size(F.array_distinct(F.split(c, ""))) / length,
        "hex_only": truth(c.rlike("^([0-9a-f]+|[0-9A-F]+)$")),
        "dictionary_share": 1 - F.length(F.regexp_replace(F.lower(c), "(" + "|".join(DICTIONARY) + ")", "")) / length,
        "issued": truth(c.rlike(ISSUED)),
        "credential_near": truth(near.rlike(_any_word(CREDENTIAL_WORDS))),
        "harmless_near": truth(near.rlike(_any_word(HARMLESS_WORDS))),
        "assigned": truth(before.rlike(r"[=:]\s*[\"']?$")),
        "quoted": truth(before.rlike("[\"']$")),
        "test_path": truth(F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False))),
    })


def rule_labels() -> Column:
    """Labels for findings that rules can decide; null for all others.

    1: a key with its issuer's mark, or a mixed string assigned to a credential's name.  0: numbers,
    digests and identifiers named as such, and names made of dictionary words.
    """
    mixed = (F.col("digit_share") < 1) & (F.col("dictionary_share") < 0.3)
    return (F.when((F.col("harmless_near") == 1) & (F.col("credential_near") == 0), 0.0)
            .when(F.col("issued") == 1, 1.0)
            .when((F.col("credential_near") == 1) & (F.col("assigned") == 1) & mixed, 1.0)
            .when((F.col("digit_share") == 1) | (F.col("dictionary_share") >= 0.5), 0.0))


def train(labelled: DataFrame):
    """A fitted forest from described findings with ``label`` 0 or 1; None unless both occur.

    At most about ``MAX_LABELLED`` findings are used, chosen by a hash of the finding.
    """
    usable = labelled.where("label IS NOT NULL")
    counts = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, MAX_LABELLED / sum(counts.values()))
    chosen = F.pmod(F.xxhash64("candidate", "before"), F.lit(1_000_000)) < int(share * 1_000_000)
    # Both labels weigh the same, however rare secrets are.
    weight = F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0]) * sum(counts.values())
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=40, maxDepth=6,
                                    featureSubsetStrategy="sqrt", seed=7)
    rows = usable.where(chosen).select("label", weight.alias("weight"), *FEATURES)
    return forest.fit(_assembled(rows).select("features", "label", "weight"))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def classify(findings: DataFrame, forest) -> DataFrame:
    """Add ``probability`` and ``is_secret``.  Without a forest, only what the rules call a secret is one."""
    if forest is None:
        chance = F.coalesce(rule_labels(), F.lit(0.0))
        return findings.withColumn("probability", chance).withColumn("is_secret", chance >= THRESHOLD)
    scored = forest.transform(_assembled(findings)).withColumn("probability", vector_to_array("probability")[1])
    return scored.withColumn("is_secret", F.col("probability") >= THRESHOLD).drop("features", "rawPrediction", "prediction")


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source", labelled: DataFrame | None = None) -> DataFrame:
    """All candidates with features, ``probability`` and ``is_secret``.

    ``labelled`` are described findings with a ``label``; by default, the findings of ``docs`` that
    ``rule_labels`` can decide.
    """
    findings = materialize(describe(find_candidates(docs, key, text, path)))
    forest = train(findings.withColumn("label", rule_labels()) if labelled is None else labelled)
    return classify(findings, forest)


def redact(docs: DataFrame, text: str = "text", path: str = "source", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``mask``.

    Only texts with a candidate are moved between tasks; all others pass straight through.
    """
    whole = F.col(f"`{text}`")
    suspect = F.coalesce(whole.rlike(CANDIDATE), F.lit(False))
    keyed = docs.where(suspect).select(F.struct("*").alias("row"), F.md5(whole).alias("digest"))
    findings = scan(docs.withColumn("digest", F.md5(whole)), "digest", text, path)
    secrets = findings.where("is_secret").groupBy("key").agg(F.collect_set("candidate").alias("secrets"))
    # Longer secrets first, in case one is part of another.
    ordered = F.expr("array_sort(secrets, (a, b) -> CASE WHEN length(a) <> length(b) THEN length(b) - length(a) "
                     "WHEN a < b THEN -1 WHEN a > b THEN 1 ELSE 0 END)")
    cleaned = F.aggregate(F.coalesce(ordered, F.expr("array()").cast("array<string>")), F.col(f"row.`{text}`"),
                          lambda done, secret: F.replace(done, secret, F.lit(mask)))
    joined = keyed.join(secrets.withColumnRenamed("key", "digest"), "digest", "left")
    changed = joined.select(*[(cleaned if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
    return docs.where(~suspect).unionByName(changed)
