"""Scan for secrets: candidates by their shape or by the key word they are assigned to, false positives removed by a random forest.

Long strings that mix letters and digits are mostly harmless: numbers, checksums, host names, placeholders.
The forest tells them from credentials by length, character transitions, the share covered by dictionary
words, the path of the text, and the words just before.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The value after a key word, up to its closing quote or, without quotes, to the next white space.
_ASSIGNED = r"(?<=(?i:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key)[\"'`]?\s{0,3}(?:=>|:=|[=:])\s{0,3}"
_VALUE = "|".join([*(rf"(?<={q}){_ASSIGNED}{q})[^{q}\n]+" for q in "\"'`"), rf"(?<=[=:>\s]){_ASSIGNED})[^\s\"'`=:>][^\s\"'`,;]*"])
# Or a run of at least twelve such characters with a digit or a capital after a small letter, and its padding.
CANDIDATE = _VALUE + r"|(?<![\w+/.-])(?=[\w+/.-]*?(?:[0-9]|[a-z][A-Z]))[\w+/.-]{12,}={0,2}"
CONTEXT = 60

_KEY_WORDS = "token|secret|passw(or)?d|pwd|api.?key|access.?key|private.?key|credential|bearer|authorization|auth|signing"
_HARMLESS_WORDS = "commit|checksum|sha-?[0-9]+|md5|digest|revision|uuid|guid|etag|version|build|order|invoice|phone|isbn|number|mail|host|url"
_DICTIONARY = ("your|example|sample|test|dummy|placeholder|change|here|insert|xxx+|key|token|secret|password|user|name|mail|host|server|local|file|path|"
               "lib|src|bin|index|main|data|page|site|image|release|version|final|draft|report|python|java|script|module|package|com|org|net|html|json|txt")
# Code that reads a value from elsewhere or leaves it open, and words that stand for a value.
_EXPRESSION = r"^[$<{(\[%*]|[(\[{]|^[A-Za-z_]+(\.[A-Za-z_]+)+$|^[*.x]+$"
_PLAIN_WORDS = r"(?i)^(none|null|nil|true|false|undefined|string|str|text|required|optional|empty|unknown|reset|expired|invalid|missing|the|a|an|is|not|must|your|enter|please)\b"
_FEATURES = ["length", "runs", "distinct", "digits", "dictionary", "only_hex", "only_digits", "dots", "test_path", "key_words", "harmless_words", "assigned", "quoted",
             "usual_characters", "spaces", "expression", "plain_word"]


def features(candidate: Column, before: Column, path: Column) -> list[Column]:
    """What the forest knows of a candidate, in the order of the feature names."""
    size = F.length(candidate)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(candidate, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    near = F.lower(before)
    share = lambda pattern, text: (size - F.length(F.regexp_replace(text, pattern, ""))) / size
    found = [size, F.length(kinds) / size, F.size(F.array_distinct(F.split(candidate, ""))), share("[0-9]", candidate), share(_DICTIONARY, F.lower(candidate)),
             candidate.rlike("^[0-9a-fA-F]+$"), candidate.rlike("^[0-9.+-]+$"), share("[./]", candidate), F.lower(path).rlike("test|example|fixture|sample|docs?/"),
             near.rlike(_KEY_WORDS), near.rlike(rf"\b({_HARMLESS_WORDS})\b"), before.rlike(r"[=:]\s*[\"'`]?$"), before.rlike("[\"'`]$"),
             share(r"[\w\s+/.=-]", candidate), share(r"\s", candidate), candidate.rlike(_EXPRESSION), candidate.rlike(_PLAIN_WORDS)]
    return [c.cast("double").alias(n) for c, n in zip(found, _FEATURES)]


def labelled_findings(spark: SparkSession, rows: int = 6000, seed: int = 0) -> DataFrame:
    """Made-up findings with their verdicts: (candidate, before, path, is_secret).

    Half are random credentials where code or chat would show them, half are look-alikes.  A quarter of both are
    values of any form after a key word: passwords and passphrases, or code, placeholders and plain words.
    """
    def pick(tag: str, options: list[Column]) -> Column:
        return F.element_at(F.array(*options), (F.pmod(F.xxhash64("id", F.lit(f"{seed}{tag}")), F.lit(len(options))) + 1).cast("int"))

    def texts(tag: str, options: str) -> Column:
        return pick(tag, [F.lit(o) for o in options.split("|")])

    hexes = F.sha2(F.concat(F.col("id").cast("string"), F.lit(f"-{seed}")), 256)
    base = F.translate(F.base64(F.unhex(hexes)), "/", "_")
    digits = F.translate(hexes, "abcdef", "012345")
    length = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(25)) + 16).cast("int")
    secret = pick("secret", [F.substring(hexes, 1, 40), F.substring(hexes, 1, 32), hexes, F.left(base, length), F.left(base, length),
                             F.concat(texts("prefix", "ghp_|sk_live_|xoxb-|AKIA|pat-"), F.left(base, length)), F.upper(F.left(hexes, length))])
    secret_before = F.concat(texts("lead", "|the |and set |config |export |of "), texts("key", "token|api_key|API-KEY|secret|client_secret|password|PASSWORD|access_key|auth_token|TOKEN"),
                             texts("sign", " = \"| = '|=|: |: \"|\": \"| = "))
    bearer = F.lit("Authorization: Bearer ")
    plain = pick("plain", [
        F.left(digits, F.lit(16)), F.left(digits, length), F.substring(hexes, 1, 40), F.substring(hexes, 1, 32), hexes,
        F.concat_ws("-", F.substring(hexes, 1, 8), F.substring(hexes, 9, 4), F.substring(hexes, 13, 4), F.substring(hexes, 17, 4), F.substring(hexes, 21, 12)),
        F.concat(texts("box", "mail|host|server|www|files"), F.left(digits, F.lit(1)), F.lit("."), texts("zone", "example.com|example.org|site.example.net")),
        F.concat(texts("dir", "src/main/|lib/python3/|release-2024.|images/page-"), F.left(digits, F.lit(3)), texts("file", "/index.html|/module.json|-final|/test_data.txt")),
        F.concat(F.left(digits, F.lit(4)), F.lit("-01-15T10.30.00"))])
    plain_before = texts("prose", "see the |of and to |in commit |checksum: |sha1 |md5 = |order number |call |at |build |revision |etag: \"|digest = \"|from user@|, der |la de ")
    placeholder = F.concat(texts("fake", "your-api-key-here-|example_token_|xxxxxxxxxxxxxxxx|changeme-password-|test-secret-key-"), F.left(digits, F.lit(2)))
    some = "river|candle|orange|window|silver|tiger|planet|garden|copper|winter|monkey|rocket|violin|marble|forest|pepper"
    gap = texts("gap", " |-||_")
    chosen = pick("chosen", [
        F.concat(F.left(base, F.lit(4)), texts("s1", "!|&|#|$|@|%|^|*"), F.substring(base, 9, 3), texts("s2", "!|?|#|~|@|"), F.left(digits, F.lit(2))),
        F.concat(texts("w1", some), F.left(digits, F.lit(2)), texts("s3", "!|?|#||")),
        F.concat(texts("w1", some), gap, texts("w2", some), gap, texts("w3", some)),
        F.concat(texts("w1", some), gap, texts("w2", some), gap, texts("w3", some), gap, texts("w4", some))])
    open_value = texts("open", "None|null|true|false|string|required|optional|undefined|********|<password>|${PASSWORD}|os.environ['TOKEN']|getpass.getpass()|"
                               "process.env.TOKEN|config.get('secret')|self.token|request.form|changeme|your password here|enter your password|password|example|"
                               "must|the user name|reset|invalid token|{{ secret }}|test|placeholder|xxxxxxxx")
    value_before = F.concat(texts("lead", "|the |and set |config |export |of "), texts("key", "token|api_key|secret|client_secret|password|PASSWORD|passphrase"), texts("open sign", " = \"|=\"|: \"|\": \""))
    value = F.pmod(F.xxhash64("id", F.lit(f"{seed}value")), F.lit(4)) == 0
    truth = F.pmod(F.xxhash64("id", F.lit(f"{seed}truth")), F.lit(10))
    return spark.range(rows).select(
        F.when(value, F.when(truth < 5, chosen).otherwise(open_value)).when(truth < 5, secret).when(truth < 6, placeholder).otherwise(plain).alias("candidate"),
        F.when(value, value_before).when(truth == 0, bearer).when(truth < 6, secret_before).otherwise(plain_before).alias("before"),
        texts("path", "src/app|web|config/prod|notes|tests/unit|docs/guide").alias("path"), (truth < 5).cast("int").alias("is_secret"))


def train(findings: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel:
    """Fit the forest on labelled findings."""
    rows = findings.select("is_secret", *features(F.col("candidate"), F.col("before"), F.col("path")))
    forest = RandomForestClassifier(labelCol="is_secret", featuresCol="features", numTrees=trees, maxDepth=depth, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), forest]).fit(rows)


def candidates(docs: DataFrame, key: str, text: str, path: str | None) -> DataFrame:
    """Every candidate with its number in the text and the characters before it.

    The gaps between candidates are what splitting the text at them leaves, so no position is searched twice.
    """
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("candidate"),
                         F.transform(F.split(text, CANDIDATE), lambda gap: F.right(gap, F.lit(CONTEXT))).alias("before"))
    return (docs.filter(F.col(text).rlike(CANDIDATE))
            .select(F.col(key).alias("key"), (F.col(path) if path else F.lit("")).alias("path"), F.posexplode(pairs).alias("nth", "found"))
            .select("key", F.coalesce("path", F.lit("")).alias("path"), "nth", "found.candidate", "found.before").filter("candidate is not null"))


def find_secrets(docs: DataFrame, model: PipelineModel, key: str = "doc_id", text: str = "text", path: str | None = None, least: float = 0.5) -> DataFrame:
    """One row per secret: ``key``, ``nth`` (its number among the text's candidates), ``secret``, ``before`` and ``probability``.

    Texts without secrets, NULL and empty ones included, have no row.  Repeated rows are reported each.
    """
    found = candidates(docs, key, text, path)
    judged = model.transform(found.select("*", *features(F.col("candidate"), F.col("before"), F.col("path"))))
    return (judged.withColumn("probability", vector_to_array("probability")[1]).filter(F.col("probability") >= least)
            .select(F.col("key").alias(key), "nth", F.col("candidate").alias("secret"), "before", "probability"))
