"""Finds secrets in text, with a random forest that removes false positives.

Every long word is a candidate, and so is every value assigned to a credential
name, however short, and every private key block.  Most are ordinary: compound
words, addresses, file names.  The forest tells them from keys and passwords by
length, character transitions, how much of the value ordinary words explain,
the document's path, and the words beside it.  Private key blocks and keys with
a provider's own prefix need no judgement.

It learns from labelled findings.  Where none are given, the plain cases of the
corpus serve: values assigned to a credential name are secrets, values made of
ordinary words are not, and everything in between is left for the forest.
Only Spark expressions and Spark's own forest are used.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.scratch import join_small, stored

# Words of this length are candidates wherever they stand.
LEAST_LENGTH = 16
# The forest is fitted on about this many labelled findings of each class at most.
TRAINING_ROWS = 20_000
DICTIONARY_WORDS = 200
REDACTED = "[redacted]"

_CREDENTIAL = r"(?i)(token|secret|passw(or)?d|pwd|api_?-?key|access_?key|private_?key|credential|bearer|auth)"
# A name that ends in or goes on from a credential word (not "author" or "tokens"), up to its "=" or ":".
_ASSIGNED = (
    r"(?i:token|secrets?|passw(?:or)?ds?|passphrase|pwd|api_?-?key|access_?key|private_?key|credentials?|bearer|auth)"
    r"(?![a-z])[\w.-]{0,40}+[^\w\s=:]{0,5}+\s?[=:]+>?"
)
# A value ends at a quote, white space or the next parameter of an address.
_VALUE = r"""([^\s"'`&]*+(?:&(?!\w{1,40}=)[^\s"'`&]*+){0,20})"""
# A value in quotes may hold spaces.
_QUOTED = rf"""{_ASSIGNED}\s?(["'`])((?:(?!\1)[^\n]){{1,200}})\1"""
# From its first to its last line; if that is missing, as far as the encoded lines go.
_KEY_NAME = "[A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
_KEY_BLOCK = rf"-----BEGIN {_KEY_NAME}(?:[^-]*+(?:-{{1,4}}(?!-)[^-]*+){{0,50}}-----END {_KEY_NAME}|(?:\s*[A-Za-z0-9+/=]{{16,}}+){{0,500}})"
# Published forms of providers' keys.
_OWN_PREFIX = r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|AIza[\w-]{35}|sk_live_[A-Za-z0-9]{16}|xox[abp]-[\w-]{10})"
_PLACEHOLDER = r"(?i)(example|sample|dummy|placeholder|changeme|your[_-]|xxxx|<.*>)"
_SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|doc)"
FEATURES = [
    "length", "class_changes", "vowel_changes", "digit_share", "dictionary_share",
    "sample_path", "credential_beside", "assigned", "quoted", "placeholder",
]


def _passages(documents: DataFrame, path: str) -> DataFrame:
    """Secrets of more than one word: private key blocks and quoted values with spaces."""
    quoted = F.filter(F.regexp_extract_all("text", F.lit(_QUOTED), F.lit(2)), lambda v: v.rlike(r"\s"))
    return (
        documents.where(F.col("text").rlike(_QUOTED) | F.col("text").contains("PRIVATE KEY"))
        .select(
            "doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), "text",
            F.explode(F.array_distinct(F.concat(F.regexp_extract_all("text", F.lit(_KEY_BLOCK), F.lit(0)), quoted))).alias("value"),
        )
        .select(
            "doc_id", "path", (F.size(F.split(F.expr("left(text, position(value, text) - 1)"), r"[\x09-\x0D ]+")) - 1).alias("position"),
            F.col("value").alias("word"), F.lit(True).alias("stated"), F.lit("").alias("before"), F.lit("").alias("after"), "value",
        )
    )


def candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Long words, assigned credentials and key blocks with their position, neighbours and document path."""
    return _single_words(documents, path).unionByName(_passages(documents, path))


def _single_words(documents: DataFrame, path: str) -> DataFrame:
    words = F.split("text", r"[\x09-\x0D ]+")
    numbered = lambda w, i: F.struct(i.alias("position"), w.alias("word"))
    long_words = F.array_compact(F.transform("words", lambda w, i: F.when(F.length(w) >= LEAST_LENGTH, numbered(w, i))))
    near = lambda offset: F.coalesce(F.get("words", F.col("position") + offset), F.lit(""))
    ahead = F.concat_ws(" ", near(-2), near(-1))
    # Credentials assigned inside the word, or by the words before it.
    inside = F.regexp_extract_all("word", F.lit(rf"""{_ASSIGNED}["'`]*{_VALUE}"""), F.lit(1))
    whole = F.when(ahead.rlike(rf"{_ASSIGNED}[^\w\s]*$"), F.array(F.regexp_extract("word", rf"""^["'`(\[{{<]*{_VALUE}""", 1)))
    stated = F.transform(F.concat(inside, F.coalesce(whole, F.array().cast("array<string>"))), lambda v: F.regexp_replace(v, r"(?<![.,;:>)\]}])[.,;:>)\]}]++$", ""))
    # The long value: what follows an assignment inside the word, without quotes and marks around it.
    long_value = F.regexp_replace("word", r"^(?:[\w.-]++[=:])?[^\w+/]*+|(?<![^\w+/=])[^\w+/=]++$", "")
    values = F.concat("stated", F.filter(F.array(long_value), lambda v: F.length(v) >= LEAST_LENGTH))
    return (
        documents.select(
            "doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), words.alias("words"),
            F.col("text").rlike(_ASSIGNED).alias("assigns"),
        )
        # Only texts that assign a credential are searched word by word.
        .withColumn("found", F.when(F.col("assigns"), F.transform("words", numbered)).otherwise(long_words))
        .where(F.size("found") > 0)
        .select("doc_id", "path", "words", F.inline("found"))
        .where((F.length("word") >= LEAST_LENGTH) | F.concat_ws(" ", ahead, "word").rlike(_ASSIGNED))
        .select(
            "doc_id", "path", "position", "word", F.filter(stated, lambda v: v.rlike(r"[\p{L}\p{N}]")).alias("stated"),
            F.concat_ws(" ", ahead, F.regexp_extract("word", r"^[\w.-]+[=:](?=.)", 0)).alias("before"),
            near(1).alias("after"),
        )
        .select("*", F.explode(F.array_distinct(values)).alias("value"))
        .withColumn("stated", F.array_contains("stated", F.col("value")))
    )


def _features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    value, n = F.col("value"), F.length("value")
    changes = F.regexp_count(value, F.lit(r"[a-z](?![a-z])|[A-Z](?![A-Z])|[0-9](?![0-9])"))
    vowels = F.regexp_count(F.lower(value), F.lit(r"[aeiou](?![aeiou])"))
    # Longer words first, so that they are preferred where several fit.
    listed = "|".join(sorted(dictionary, key=len, reverse=True)) or "$^"
    flag = lambda condition: condition.cast("double")
    return found.select(
        "*",
        n.cast("double").alias("length"),
        (changes / n).alias("class_changes"),
        (vowels / n).alias("vowel_changes"),
        (F.regexp_count(value, F.lit("[0-9]")) / n).alias("digit_share"),
        (1 - F.length(F.regexp_replace(F.lower(value), listed, "")) / n).alias("dictionary_share"),
        flag(F.col("path").rlike(_SAMPLE_PATH)).alias("sample_path"),
        flag(F.col("stated") | F.concat_ws(" ", "before", "after").rlike(_CREDENTIAL)).alias("credential_beside"),
        flag(F.col("stated") | F.col("before").rlike(r"[=:]\s*$")).alias("assigned"),
        flag(F.col("word").rlike(r"""["'`]""")).alias("quoted"),
        flag(F.concat_ws(" ", "before", "value").rlike(_PLACEHOLDER)).alias("placeholder"),
        (F.startswith(value, F.lit("-----BEGIN ")) | value.rlike(_OWN_PREFIX)).alias("known_form"),
    )


def plain_cases():
    """1 for values assigned to a credential name, 0 for ordinary words and values of up to 3 signs, else null."""
    random_looking = (F.col("digit_share") >= 0.1) & (F.col("class_changes") >= 0.2)
    stated = (F.col("credential_beside") == 1) & (F.col("assigned") == 1) & (F.col("placeholder") == 0)
    return F.when(F.col("known_form"), None).when(F.col("length") <= 3, 0.0).when(stated & random_looking, 1.0).when((F.col("digit_share") == 0) | F.col("value").contains("@"), 0.0)


def find_secrets(documents: DataFrame, findings: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """Candidates of every document with the forest's ``probability`` and ``is_secret``.

    ``findings`` may hold labelled findings: ``value`` and ``label`` (1: a
    secret), matched to the candidates of these documents.  Returns
    ``doc_id``, ``position`` (word number), ``value``, ``probability`` and
    ``is_secret``.  With labels of one class only there is nothing to learn,
    and the labels themselves decide.  Null and empty texts have no
    candidates; repeated rows are reported once per row.
    """
    found = stored(candidates(documents), "secret_candidates")
    beside = F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), " "))
    dictionary = [
        r["word"]
        for r in found.select(beside.alias("word")).where(F.col("word").rlike("^[a-z]{3,}$") & ~F.col("word").rlike(_CREDENTIAL))
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    ]
    described = _features(found, dictionary).withColumn("label", plain_cases())
    if findings is not None:
        given = findings.groupBy("value").agg(F.max(F.col("label").cast("double")).alias("given"))
        described = described.drop("label").join(given, "value", "left").withColumnRenamed("given", "label")
    described = stored(described, "secret_features")

    classes = {r["label"]: r["count"] for r in described.where("label IS NOT NULL").groupBy("label").count().collect()}
    if len(classes) < 2:
        probability = F.coalesce("label", F.lit(0.0))
        judged = described.withColumn("probability", probability)
    else:
        shares = {label: min(1.0, TRAINING_ROWS / n) for label, n in classes.items()}
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=6, seed=17)
        model = forest.fit(assembler.transform(described.sampleBy("label", shares, seed=17)))
        scored = model.transform(assembler.transform(described.drop("label")))
        judged = scored.withColumn("probability", F.get(vector_to_array("probability"), F.lit(1)))
    judged = judged.withColumn("probability", F.when(F.col("known_form"), 1.0).otherwise(F.col("probability")))
    return judged.select("doc_id", "position", "value", "probability", (F.col("probability") >= least).alias("is_secret"))


def redact(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """``documents`` with every found secret in ``text`` replaced; ``n_chars`` follows.

    Longer secrets are replaced first, so that none is left in part because
    another one lies within it.  Short ones are replaced only where they stand
    alone, not inside other words.
    """
    by_length = F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value")), asc=False)
    values = stored(
        secrets.where("is_secret AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.transform(by_length, lambda s: s["value"]).alias("secrets")),
        "secret_values",
    )
    rows = documents.select("doc_id", F.struct("*").alias("document"))
    joined = join_small(rows, values, "doc_id", "left", array="secrets")
    literal = lambda value: F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = lambda value: F.concat(F.lit(r"(?<![\p{L}\p{N}])"), literal(value), F.lit(r"(?![\p{L}\p{N}])"))
    without = lambda text, value: F.when(F.length(value) >= LEAST_LENGTH, F.replace(text, value, F.lit(REDACTED))).otherwise(
        F.regexp_replace(text, alone(value), F.lit(REDACTED))
    )
    clean = F.aggregate("secrets", F.col("document.text"), without)
    changed = {"text": clean}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length(clean).cast(documents.schema["n_chars"].dataType)
    return joined.select(
        *[
            F.when(F.col("secrets").isNotNull(), changed[c]).otherwise(F.col(f"document.{c}")).alias(c)
            if c in changed
            else F.col(f"document.`{c}`").alias(c)
            for c in documents.columns
        ]
    )


def scan_documents(spark, data_dir: str) -> DataFrame:
    """Secret candidates of the whole ``documents`` table, values shown by their hash."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("value_sha256", F.sha2("value", 256)).drop("value")
