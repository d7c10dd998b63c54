"""Personal data in texts: generated candidates, judged by boosted trees.

Strict patterns with checks (address parts, check digits, digit counts) find
e-mail and network addresses, card and phone numbers. Looser patterns propose
further spans, such as "name (at) example.org" or a number without its country
code. No text says which of these are personal data, so boosted trees learn from
examples whose truth is known: spans that passed or failed their check, rewritten
into looser forms and found again by the loose patterns, and made-up ones, which
include dates, order numbers and versions. A threshold set on examples that the
trees have not seen decides which loose spans are added. Everything is SQL functions
and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.tables import settled

KINDS = ("email", "ip", "card", "phone")
LEARNED = 10_000  # most spans that passed, and that failed, their check to learn from, about
MADE_UP = 2_000   # made-up numbers and addresses of each form
WRONG = 0.01      # share of wrong examples set aside that may pass the threshold

# A run of characters is entered at its start or where the last match ended, so that no text takes quadratic time.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_DOT = r"(?:\x20?(?:\.|\[\.\]|\(\.\)|\(dot\)|\[dot\])\x20?)"
LOOSE = {
    "email": r"(?:(?<![^\s@()\[\]])|\G)[^\s@()\[\]]++\x20?(?:@|\(at\)|\[at\])\x20?[^\s@()\[\]]++"
             r"(?:\x20?(?:\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)*+",
    "ip": rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[\x20._/-]{0,2}+[0-9]){11,18}(?![0-9])",
    "phone": r"(?<![+(0-9])[+(]{0,2}+[0-9](?:[()\x20./-]{0,3}+[0-9]){5,}+",
}
# Looser forms of strict spans, made from a span's "body" or its "digits".
REWRITTEN = {
    "email": ["replace(body, '@', ' (at) ')", "replace(body, '@', '(at)')", "replace(body, '@', ' [at] ')",
              "replace(replace(body, '@', ' (at) '), '.', ' (dot) ')"],
    "ip": ["replace(body, '.', '[.]')", "replace(body, '.', ' . ')", "replace(body, '.', '(.)')"],
    "card": [rf"regexp_replace(digits, '([0-9]{{4}})(?=[0-9])', '$1{mark}')" for mark in (".", "/", "_", "  ")],
    "phone": [rf"regexp_replace(right(digits, 10), '^(...)(...)', '{form}')"
              for form in ("($1) $2-", "$1-$2-", "$1.$2.", "$1 $2 ", "0$1/$2")] + ["concat('00', digits)"],
}
# Made-up spans of each kind and numbers that are none, from the random digits "r".
SEEDS = {
    "email": "concat(char(97 + r % 26), 'nn', left(r, 3), '@host', right(r, 2), element_at(array('.org', '.com', '.de'), "
             "int(r % 3) + 1))",
    "ip": "concat_ws('.', r % 256, r div 7 % 256, r div 11 % 256, r div 13 % 256)",
    "card": "filter(transform(sequence(0, 9), d -> concat('4', right(r, 14), d)), c -> luhn_check(c))[0]",
    "phone": "concat('+', 1 + r % 98, right(r, 10))",
}
OTHERS = [
    "date_format(date_add(date '1990-01-01', int(r % 20000)), '{}')".format(form)
    for form in ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "yyyy-MM-dd HH", "yyyyMMdd", "yyyy/MM/dd - yyyy/MM/dd")
] + ["concat(1900 + r % 150, '-', 1900 + r div 7 % 150)", "concat(2000 + r % 40, '-', right(r, 6))",
     "concat(right(r, 4), '-', left(r, 6))", "right(r, 8)", "right(r, 12)", "right(r, 14)", "string(r)", "concat('00', right(r, 14))", "concat(r, left(r, 3))", "concat('No. ', right(r, 10))",
     "concat_ws('.', r % 20, r div 7 % 30, r div 11 % 9000)", "concat_ws(' ', 1 + r % 9, left(r, 3), right(r, 3))",
     "concat('978-', 1 + r % 9, '-', right(r, 2), '-', left(r, 6), '-', r % 10)", "concat('3.', right(r, 9))",
     "concat('see @name', r % 100)", "concat_ws('.', 256 + r % 700, left(r, 2), right(r, 1), r % 100)"]
FEATURES = ("kind_at", "length", "digits", "letters", "marks", "blanks", "dots", "plus", "groups", "first_group",
            "second_group", "last_group", "largest", "luhn", "zeros", "ends_in_name", "word_before", "colon_before", "digit_after")


def _spans(kind: str, pattern: str, strict: bool) -> Column:
    """Matches of a pattern with the text in front of each, as an array."""
    pairs = F.arrays_zip(F.split("text", pattern, -1).alias("gap"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("body"))
    named = F.transform(pairs, lambda p: F.struct(
        F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.length(p["gap"]).alias("skipped"),
        F.right(p["gap"], F.lit(12)).alias("before"), p["body"].alias("body")))
    return F.filter(named, lambda s: s["body"].isNotNull())


def _valid() -> Column:
    """The check of each strict pattern."""
    digits = F.regexp_replace("body", "[^0-9]", "")
    parts = F.split("body", r"\.")
    small = F.forall(parts, lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(F.col("kind") == "email", True)
            .when(F.col("kind") == "ip", small)
            .when(F.col("kind") == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
            .otherwise(F.length(digits).between(9, 15)))


def candidates(docs: DataFrame) -> DataFrame:
    """All strict and loose spans with start and end in characters; ``valid`` says whether a strict one passed."""
    proposed = [_spans(kind, pattern, strict)
                for patterns, strict in ((STRICT, True), (LOOSE, False)) for kind, pattern in patterns.items()]
    rows = (docs.filter(F.col("text").rlike("[0-9@]|[(\\[]at[)\\]]"))
            .select("doc_id", F.posexplode(F.concat(*proposed)).alias("i", "s")).select("doc_id", "i", "s.*"))
    passed = Window.partitionBy("doc_id", "kind", "strict").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("skipped") + F.length("body")).over(passed)
    return (rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("body"))
            .withColumn("valid", F.when(F.col("strict"), _valid())).drop("i", "skipped"))


def _count(column: str, pattern: str) -> Column:
    return F.length(F.regexp_replace(column, f"[^{pattern}]", "")).cast("double")


def _features() -> list[Column]:
    """Format and context of a span as numbers."""
    digits = F.regexp_replace("body", "[^0-9]", "")
    groups = F.filter(F.split("body", "[^A-Za-z0-9]+"), lambda g: g != "")
    numbers = F.transform(groups, lambda g: F.coalesce(g.try_cast("int"), F.lit(0)))

    def size(at: int) -> Column:
        return F.coalesce(F.length(F.try_element_at(groups, F.lit(at))), F.lit(0))

    values = {
        "kind_at": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")),
        "length": F.length("body"), "digits": F.length(digits), "letters": _count("body", "A-Za-z"),
        "marks": _count("body", "()/-"), "blanks": _count("body", r"\x20"), "dots": _count("body", "."),
        "plus": _count("body", "+"), "groups": F.size(groups), "first_group": size(1), "second_group": size(2),
        "last_group": size(-1), "largest": F.least(F.coalesce(F.array_max(numbers), F.lit(0)), F.lit(9999)),
        "luhn": F.coalesce(F.call_function("luhn_check", digits), F.lit(False)).cast("int"),
        "zeros": F.col("body").startswith("00").cast("int"),
        "ends_in_name": F.col("body").rlike(r"(?:\.|dot[)\]]\x20?)[A-Za-z]{2,}[^A-Za-z0-9]*$").cast("int"),
        "word_before": F.col("before").rlike(r"(?i)(mail|phone|tel|call|fax|contact|card|ip)[^A-Za-z]*$").cast("int"),
        "colon_before": F.col("before").rlike(r":\s*$").cast("int"),
        "digit_after": F.col("before").rlike(r"[0-9]\s*$").cast("int")}
    return [values[name].cast("double").alias(name) for name in FEATURES]


def _examples(strict: DataFrame) -> DataFrame:
    """Loose spans with a known ``label``: found in rewritten strict spans and in made-up texts."""
    spark = strict.sparkSession
    sizes = {r.valid: r.n for r in strict.groupBy("valid").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id", "start", "kind"), F.lit(1_000_000)) / 1e6
    share = F.when(F.col("valid"), LEARNED / max(sizes.get(True, 1), 1)).otherwise(LEARNED / max(sizes.get(False, 1), 1))
    known = strict.filter(draw < share).select("kind", "before", "body", "valid")
    random = spark.range(MADE_UP).selectExpr("1000000000000000 + pmod(xxhash64(id), 9000000000000000L) as r")
    context = F.expr("element_at(array('', 'call ', 'mail: ', 'the ', 'no. '), int(r div 17 % 5) + 1)").alias("before")
    for kind, seed in SEEDS.items():
        known = known.union(random.select(F.lit(kind), context, F.expr(seed), F.lit(True)))
    # A number of the wrong length has no loose form of its own: it stays as it is, without the plus sign.
    plain = F.expr("array(replace(body, '+', ''))")
    forms = plain
    for kind, rewritten in REWRITTEN.items():
        fits = (F.col("kind") == kind) & (F.col("valid") | (F.col("kind") != "phone"))
        forms = F.when(fits, F.array(*map(F.expr, rewritten))).otherwise(forms)
    texts = (known.withColumn("digits", F.regexp_replace("body", "[^0-9]", ""))
             .select("kind", "before", F.explode(forms).alias("form"), "valid"))
    others = random.select(F.lit("").alias("kind"), context, F.explode(F.array(*map(F.expr, OTHERS))).alias("form"),
                           F.lit(False).alias("valid"))
    found = (texts.union(others).select("kind", "valid", F.length("before").alias("from"),
                                        F.concat("before", "form", F.lit(" and")).alias("text"))
             .select("kind", "valid", "from", F.xxhash64("text").alias("draw"),
                     F.explode(F.concat(*[_spans(kind, pattern, False) for kind, pattern in LOOSE.items()])).alias("s")))
    # A span of another kind than the text's is wrong, and one that lies in the context says nothing.
    right = F.col("valid") & (F.col("s.kind") == F.col("kind"))
    return found.filter(F.col("s.skipped") + F.length("s.body") > F.col("from")).select(
        right.cast("double").alias("label"), "draw", "s.kind", "s.before", "s.body")


def _selected(loose: DataFrame, strict: DataFrame) -> DataFrame:
    """Loose spans that the boosted trees take for personal data."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    known = settled(vectors.transform(_examples(strict).select("label", "draw", *_features())).select(
        "label", "draw", "features"))
    aside = F.pmod(F.col("draw"), F.lit(4)) == 0
    model = GBTClassifier(maxIter=20, maxDepth=5, seed=1, maxBins=64).fit(known.filter(~aside))
    chance = vector_to_array("probability")[1]
    limit = (model.transform(known.filter(aside & (F.col("label") == 0)))
             .agg(F.percentile(chance, F.lit(1 - WRONG))).first()[0])
    judged = model.transform(vectors.transform(loose.select("*", *_features())))
    return judged.filter(chance > F.lit(max(limit, 0.5))).select(loose.columns)


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns one row per document: doc_id, and ``found``, an array of (start,
    end, kind, strict) in characters, ordered by start and then by kind as in
    ``KINDS``. Strict spans always stay; added spans overlap none of them, though those
    of two kinds may overlap each other. Null
    and empty texts have no spans. An empty table gives no rows.
    """
    every = settled(candidates(docs))
    strict = every.filter("strict and valid")
    # A document's strict spans as one sorted row; its length is bounded by the text's.
    taken = strict.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("taken"))
    overlaps = F.exists("taken", lambda t: (t["start"] < F.col("end")) & (t["end"] > F.col("start")))
    loose = (every.filter("not strict").join(taken, "doc_id", "left")
             .filter(~F.coalesce(overlaps, F.lit(False))).drop("taken"))
    added = _selected(loose, every.filter("strict"))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("place")
    spans = strict.select(every.columns).union(added.select(every.columns)).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", place, "end", "kind", "strict"))).alias("found"))
    none = F.array().cast("array<struct<start:long,place:long,end:long,kind:string,strict:boolean>>")
    return docs.select("doc_id").join(spans, "doc_id", "left").select("doc_id", F.coalesce("found", none).alias("found"))
