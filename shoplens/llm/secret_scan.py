"""Secrets in text: wide candidate search, then a random forest that removes
false positives."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.quality_rules import STOP_WORDS
from shoplens.session import stage

SPACE = r"\x20\x09-\x0D"
# Characters on either side of a candidate that are looked at.
NEAR = 100
CREDENTIAL_WORD = (r"(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_\-]?key|access[_\-]?key|private[_\-]?key"
                   r"|credential|auth(?!ors?\b))")
# From the end of a name that holds a credential word up to the value: password=, "api_key": ",
# Authorization: Bearer.  The name is looked back at, so it can be a candidate itself.
AFTER_NAME = r"(?=[\\\"'\] \t]{0,9}[=:])(?<=" + CREDENTIAL_WORD + r"[\w.\-]{0,40})"
ASSIGNMENT = (r"(?:\\?[\"'])?\]?[ \t]{0,8}(?::=|=>|={1,3}|:(?!//))[ \t]*+"
              r"(?:[\[({](?=\\?[\"']))?(?:\\?[\"'])?(?:(?i:bearer|basic)[ \t]++)?")
# Quoted values go to their closing quote.  Others go to a space, or to a
# separator that closes the field or has the next name behind it.
VALUE = (r"(?:(?<=\\[\"'])[^\"'\\\n]++"
         r"|(?<=(?<!\\)\")[^\"\\\n]*+(?:\\.[^\"\\\n]*+){0,200}(?<!\")"
         r"|(?<=(?<!\\)')[^'\\\n]*+(?:\\.[^'\\\n]*+){0,200}(?<!')"
         r"|(?<![\"'])[^\s\"'&;,][^\s\"'&;,<>]*+"
         r"(?:[\"'&;,<>](?![\s\"'&;,<>/)}\]]|$|[\"']?[\w.\-]+[\"']?[=:]|(?<=;)[\w ]+=)[^\s\"'&;,<>]*+){0,200})")
# The front of a link up to the password, as in scheme://user:password@host
LINK_USER = r"://[^\s/?#:@\"'<>]*+:"
LINK_PASSWORD = r"[^\s@]++(?:@[^\s@/?#,;&\"'<>]++){0,9}(?=@)"
# An unbroken run of key characters that holds a digit.
KEY_RUN = r"(?=[A-Za-z0-9+/_\-]*[0-9])[A-Za-z0-9+/_\-]{12,}"
CANDIDATE = f"{AFTER_NAME}{ASSIGNMENT}{VALUE}|{LINK_USER}{LINK_PASSWORD}|{KEY_RUN}"
# Values that stand for a secret or for none.
PLACEHOLDER = (r"(?i)^(true|false|null|none|nil|undefined|required|optional|redacted|changeme|(your|my)?[_\-]?"
               r"(password|passwd|pass|pwd|secret|token|api[_\-]?key)|[x*.\-]+|<.*>?|[$%]?\{.*|\$\w+)[.,;:)]*$")
TEST_PATH = r"(?i)(test|example|sample|fixture|mock|doc)"
# Prefixes and lengths of keys that issuers mark as such.
ISSUED_KEY = (r"^(AKIA[0-9A-Z]{16}|ASIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{16,}"
              r"|xox[abprs]-[A-Za-z0-9\-]{10,}|AIza[A-Za-z0-9_\-]{35})$")
MAX_TRAINING_FINDINGS = 50_000

FEATURES = ("length", "digit_share", "upper_share", "transition_share", "dictionary_share",
            "hex_only", "in_test_path", "credential_before", "assigned", "word_rest_chars")


def find_candidates(docs: DataFrame, text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate (a value assigned to a credential name, the
    password of a link or a run of key characters): the columns of ``docs`` except the text and
    clashing names, then position (of its first character in the text, from
    0), candidate, before (up to two words and the front of its own word),
    word and after (the next word).  Null and empty texts have none.

    Words count as far as they lie within ``NEAR`` characters, so a long line
    without spaces is not repeated for each of its candidates."""
    # The text is cut into matches and the gaps around them, each held once.
    cut = docs.filter(F.col(text_col).rlike(CANDIDATE)).withColumns({
        "_found": F.regexp_extract_all(text_col, F.lit(CANDIDATE), F.lit(0)),
        "_gaps": F.split(text_col, CANDIDATE, -1)}).withColumn("_values", F.transform(
            "_found", lambda m: F.regexp_replace(m, f"^(?:{ASSIGNMENT}|{LINK_USER})", "")))
    ends = F.aggregate(
        F.zip_with("_found", F.slice("_gaps", 1, F.size("_found")), lambda m, gap: (F.length(m) + F.length(gap)).cast("long")),
        F.array(F.lit(0).cast("long")), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def around(c: Column, i: Column) -> Column:
        part = lambda name, k: F.coalesce(F.get(name, i + k), F.lit(""))
        name = F.left(part("_found", 0), F.length(part("_found", 0)) - F.length(c))
        lead = F.concat(part("_gaps", -1), part("_found", -1), part("_gaps", 0), name)
        tail = F.concat(part("_gaps", 1), part("_found", 1), part("_gaps", 2))
        return F.struct((F.get("_ends", i + 1) - F.length(c)).alias("position"), c.alias("candidate"),
                        F.right(lead, F.lit(NEAR)).alias("lead"), F.left(tail, F.lit(NEAR)).alias("tail"))

    names = ("position", "candidate", "before", "word", "after")
    rest = [c for c in docs.columns if c not in (text_col, *names)]
    lead, tail = F.col("_at.lead"), F.col("_at.tail")
    return (cut.withColumn("_ends", ends).select(*rest, F.explode(F.transform("_values", around)).alias("_at"))
            .filter("_at.candidate != ''")
            .select(*rest, "_at.position", "_at.candidate",
                    F.regexp_extract(lead, f"(?:[^{SPACE}]+[{SPACE}]+){{0,2}}[^{SPACE}]*$", 0).alias("before"),
                    F.concat(F.regexp_extract(lead, f"[^{SPACE}]*$", 0), "_at.candidate",
                             F.regexp_extract(tail, f"^[^{SPACE}]*", 0)).alias("word"),
                    F.regexp_extract(tail, f"^[^{SPACE}]*[{SPACE}]+([^{SPACE}]+)", 1).alias("after"))
            .withColumn("_path", F.col(path_col).cast("string")))


def with_features(findings: DataFrame) -> DataFrame:
    """Add the numbers the forest judges a candidate by."""
    c, n = F.col("candidate"), F.length("candidate")
    left = F.length(F.regexp_replace(F.lower(c), "|".join(sorted(
        {w for w in STOP_WORDS if len(w) > 2 and w.isascii()}, key=lambda w: (-len(w), w))), ""))
    steps = F.regexp_count(c, F.lit(r"(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])"))
    # A name in an earlier field of the same line belongs to that field's value.
    lead = F.regexp_replace("before", r"(?s)^.*[,;&{]", "")
    in_link = F.col("before").rlike(LINK_USER + "$") & F.startswith(
        F.call_function("substring_index", "word", F.concat(F.lit(":"), c), F.lit(-1)), F.lit("@"))
    return findings.withColumns({
        "length": n, "digit_share": F.regexp_count(c, F.lit("[0-9]")) / n,
        "upper_share": F.regexp_count(c, F.lit("[A-Z]")) / n, "transition_share": steps / n,
        "dictionary_share": 1 - left / n, "hex_only": c.rlike("^[0-9a-f]+$").cast("int"),
        "in_test_path": F.coalesce(F.col("_path").rlike(TEST_PATH), F.lit(False)).cast("int"),
        "credential_before": (lead.rlike(CREDENTIAL_WORD) | in_link).cast("int"),
        "assigned": lead.rlike(r"[=:>]\s*[\[({]?\\?[\"']?\s*((?i:bearer|basic)\s+)?$").cast("int"),
        "word_rest_chars": F.length("word") - n})


def label_findings(findings: DataFrame) -> DataFrame:
    """Label the findings whose nature is plain from their form; others are left out.

    ``is_secret`` is 1 for keys of an issuer's format, passwords of links and
    values assigned to a credential name that are mixed or, if quoted or set
    with an equals sign, long; it is 0 for placeholders, short words, plain
    numbers, parts of e-mail addresses and links, and candidates made of words."""
    c, word, before = F.col("candidate"), F.col("word"), F.col("before")
    link_password = before.rlike(LINK_USER + "$") & (F.col("credential_before") == 1) & word.contains("@")
    value = ((F.col("credential_before") == 1) & (F.col("assigned") == 1) & ~before.rlike(r"://[^\s?#]*$")
             & c.rlike("[A-Za-z]") & (c.rlike("[0-9]") | before.rlike(r"(=\s*|[\"'])$") & (F.length(c) >= 8)))
    known = c.rlike(ISSUED_KEY) | link_password | value
    plain = (c.rlike(r"^[A-Za-z]{1,7}[.,;:]?$") | c.rlike(r"^[0-9+/_\-]+$") | word.rlike(r"[@]|://|\.(com|org|net)\b")
             | (F.col("dictionary_share") > 0.5))
    return (findings.withColumn("is_secret", F.when(c.rlike(PLACEHOLDER), 0).when(known, 1).when(plain, 0))
            .filter("is_secret is not null"))


def judge_findings(findings: DataFrame, labelled: DataFrame, threshold: float = 0.5,
                   max_training_findings: int = MAX_TRAINING_FINDINGS) -> DataFrame:
    """Add ``probability`` (of a true secret) and ``kept``.

    The forest is fitted on at most ``max_training_findings`` labelled rows
    (columns of ``with_features`` and is_secret), taken in order of a hash.
    Without labels of both kinds every finding is kept with probability null.
    """
    sample = stage(labelled.select(*[F.col(f).cast("double") for f in FEATURES], F.col("is_secret").cast("double"),
                                   F.xxhash64("candidate", "before", "after").alias("_order"))
                   .orderBy("_order").limit(max_training_findings))
    if sample.agg(F.count_distinct("is_secret")).first()[0] < 2:
        return findings.withColumns({"probability": F.lit(None).cast("double"), "kept": F.lit(True)})
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="is_secret", rawPredictionCol="_raw", predictionCol="_predicted",
        probabilityCol="_probability", numTrees=30, maxDepth=8, seed=7)
    model = forest.fit(assembler.transform(sample))
    return (model.transform(assembler.transform(findings))
            .withColumn("probability", vector_to_array("_probability")[1])
            .withColumn("kept", F.col("probability") >= threshold)
            .drop("_features", "_raw", "_predicted", "_probability"))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, text_col: str = "text",
                 path_col: str = "source") -> DataFrame:
    """All candidates of all texts with features, probability and verdict.

    ``labelled`` holds findings judged by people, in the layout of
    ``with_features`` with is_secret; without it, findings whose form tells
    their nature teach the forest."""
    findings = stage(with_features(find_candidates(docs, text_col, path_col)))
    labelled = labelled if labelled is not None else label_findings(findings)
    return judge_findings(findings, labelled).drop("_path")
