"""Personal data in documents: candidate spans judged by boosted trees.

Patterns propose spans.  Those of a known kind that pass its format check
are personal data.  Wider patterns propose any group of digits and spelled
out mail addresses.  Boosted trees judge these by format and context, and a
threshold calibrated on cases kept out of training selects from them.  The
trees learn from made-up cases in which it is known what a number stands for,
so they judge alike whatever the table holds.

Everything here runs as Spark expressions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.session import stored

# Possessive repeats keep long runs from filling the matcher's stack, and a
# mail address starts where a run of its letters starts or the last match ended.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"[0-9](?:[\x20./()-]{0,3}[0-9]){6,}+"
SPELLED = r"[A-Za-z0-9._-]{1,64}\x20?[(\[](?:at|AT)[)\]]\x20?[A-Za-z0-9-]{1,64}(?:\x20?(?:[(\[](?:dot|DOT)[)\]]|\.)\x20?[A-Za-z0-9-]{1,64})++"

#: Pattern of each kind and a character or pattern that any match contains.
KINDS = {"email": (EMAIL, "@"), "ip": (IP, r"[0-9]\.[0-9]"), "card": (CARD, "[0-9]{2}|[0-9][ -][0-9]"),
         "phone": (PHONE, r"\+[0-9]"), "number": (NUMBER, "[0-9]"), "spelled": (SPELLED, r"(?i)[(\[]at[)\]]")}
BASE_KINDS = ("email", "ip", "card", "phone")

#: Words before a number that tell whether it reaches a person.
REACHES = ("call", "phone", "tel", "telephone", "fax", "mobile", "cell", "whatsapp", "sms", "dial", "contact", "reach")
OTHERWISE = ("order", "invoice", "page", "version", "total", "isbn", "part", "item", "room", "since", "about", "and", "of")
#: Endings of a mail address, besides country codes of two letters.
ENDINGS = "com|org|net|edu|gov|info|biz|io|app|dev"

#: Ways to write ten digits ``d`` as a phone number, and as something else.
PHONES = ("concat('0', substr(d, 1, 2), ' ', substr(d, 3, 7))", "concat('0', substr(d, 1, 3), '/', substr(d, 4, 6))",
          "concat('(', substr(d, 1, 3), ') ', substr(d, 4, 3), '-', substr(d, 7))", "concat('0', substr(d, 1, 9))",
          "concat(substr(d, 1, 3), '-', substr(d, 4, 3), '-', substr(d, 7))", "concat_ws('.', substr(d, 1, 3), substr(d, 4, 3), substr(d, 7))")
ABROAD = ("concat('+', substr(d, 1, 2), ' ', substr(d, 3, 2), '/', substr(d, 4))", "concat('+1 ', substr(d, 1, 3), '/', substr(d, 4))")
NO_PHONES = ("concat('20', substr(d, 1, 2), '-0', substr(d, 3, 1), '-1', substr(d, 4, 1))", "concat('19', substr(d, 1, 2), '-20', substr(d, 3, 2))",
             "concat('0', substr(d, 1, 1), '/1', substr(d, 2, 1), '/20', substr(d, 3, 2))", "concat(d, d)", "concat(substr(d, 1, 5), '.', substr(d, 6, 4))",
             "concat_ws(' ', substr(d, 1, 1), substr(d, 2, 1), substr(d, 3, 1), substr(d, 4, 1), substr(d, 5, 1), substr(d, 6, 1), substr(d, 7, 1))")
#: Ways to write words ``a`` and ``b`` around an (at), as a mail address and as something else.
MAILS = ("concat(a, ' (at) ', b, ' (dot) com')", "concat(a, ' [at] ', b, '.org')", "concat(a, '(at)', b, '(dot)de')", "concat(a, ' (AT) ', b, '.co.uk')")
NO_MAILS = ("concat(a, ' (at) ', b, '. Then')", "concat(a, ' (at) ', b, '.5')", "concat(a, ' [at] ', b, '. However')")

#: Made-up cases for training and calibration.
CASES = 6000
#: Share of true cases that a chosen threshold must reach among those above it.
PRECISION = 0.95
CONTEXT = 24
FEATURES = ("size", "digits", "blanks", "dots", "dashes", "brackets", "slashes", "groups", "longest_group", "after_plus",
            "first_zero", "inside_word", "told", "mail_ending")


def matches(text: Column, pattern: str, hint: str, kind: int) -> Column:
    """Leftmost matches that do not overlap: kind, start, end, match and the text around."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = "cast(array() as array<struct<kind:int,start:int,end:int,found:string>>)"

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        one = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["hit"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], one).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.expr(empty).alias("spans")), add,
                        lambda state: state["spans"])
    return F.when(text.rlike(hint), spans).otherwise(F.expr(empty))


def luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, makes the sum a multiple of ten."""
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(places, F.lit(0), lambda sum_, i: sum_ + F.when(
        i % 2 == 1, F.substring(F.reverse(digits), i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]),
                     F.substring(F.reverse(digits), i, F.lit(1)).cast("int") + 1)))
    return total % 10 == 0


def well_formed(found: Column, after_plus: Column, kind: Column) -> Column:
    """The format check of a kind; wider kinds pass when any check would."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    ip = F.forall(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")) & found.rlike(f"^{IP}$")
    card = F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False) & found.rlike(f"^{CARD}$")
    phone = F.length(digits).between(8, 15) & after_plus
    names = list(KINDS)
    return (F.when(kind == names.index("email"), True).when(kind == names.index("ip"), ip)
            .when(kind == names.index("card"), card).when(kind == names.index("phone"), phone)
            .when(kind == names.index("number"), ip | card | phone).otherwise(False))


def candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per proposed span with its features, and one for a document without any."""
    found = F.concat(*[matches(F.col("text"), pattern, hint, i) for i, (pattern, hint) in enumerate(KINDS.values())])
    before = F.expr(f"substring(text, greatest(start - {CONTEXT}, 0) + 1, least(start, {CONTEXT}))")
    match, runs = F.col("found"), F.split(F.col("found"), "[^0-9]+")
    count = lambda signs: F.length(F.regexp_replace(match, f"[^{signs}]", ""))
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
            .withColumn("span", F.explode_outer(found)).select("document", "text", "row", "span.*")
            .withColumn("before", before)
            .withColumn("after_plus", F.col("before").endswith("+") | match.startswith("+"))
            .withColumn("valid", well_formed(match, F.col("after_plus"), F.col("kind")))
            .select("document", "row", "kind", "start", "end", "valid",
                    F.length(match).alias("size"), count("0-9").alias("digits"), count(r"\x20").alias("blanks"),
                    count(".").alias("dots"), count("-").alias("dashes"), count("()").alias("brackets"),
                    count("/").alias("slashes"), match.startswith("0").cast("int").alias("first_zero"),
                    match.rlike(rf"(?i)[.)\]]\x20?({ENDINGS}|[a-z]{{2}})$").cast("int").alias("mail_ending"),
                    F.size(runs).alias("groups"), F.array_max(F.transform(runs, F.length)).alias("longest_group"),
                    F.col("after_plus").cast("int").alias("after_plus"),
                    (F.col("before").rlike("[A-Za-z0-9]$") | F.expr("substring(text, end + 1, 1) rlike '[A-Za-z0-9]'"))
                    .cast("int").alias("inside_word"),
                    F.col("before").rlike(rf"(?i)\b({'|'.join(REACHES)})\b").cast("int").alias("told")))


def cases(spark: SparkSession, count: int = CASES) -> DataFrame:
    """Made-up texts with a number or spelled out address, and whether it is personal data.

    A number is if it is written as a phone number and the words before it
    say so, or if it starts with a country code.
    """
    ways = [(PHONES, REACHES, 1), (PHONES, OTHERWISE, 0), (NO_PHONES, REACHES + OTHERWISE, 0), (ABROAD, REACHES + OTHERWISE, 1),
            (MAILS, REACHES + OTHERWISE, 1), (NO_MAILS, REACHES + OTHERWISE, 0)]

    def pick(options: tuple[str, ...] | list[Column], salt: int) -> Column:
        options = [F.lit(o) if isinstance(o, str) else o for o in options]
        return F.element_at(F.array(*options), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))

    drawn = spark.range(0, count, numPartitions=1).select(
        "id", F.lpad(F.pmod(F.xxhash64("id"), F.lit(10**10)).cast("string"), 10, "0").alias("d")).select(
        "*", *[F.translate(F.substring("d", at, size), "0123456789", "aeioulmnrs").alias(name)
               for name, at, size in (("a", 1, 4), ("b", 5, 6))])
    made = [F.struct(F.concat(pick(words, 1), pick((" ", ": ", " me at ", " is ", " no. "), 2), pick([F.expr(f) for f in forms], 3),
                              pick(("", ".", " today", ", please"), 4)).alias("text"), F.lit(label).alias("label"))
            for forms, words, label in ways]
    return drawn.select(pick(made, 5).alias("case")).select("case.*")


def train_judge(spark: SparkSession, count: int = CASES) -> tuple[GBTClassificationModel, float]:
    """Boosted trees for candidates of the wider kinds, and the score from which they are personal data."""
    rows = as_vectors(candidates(cases(spark, count), ["label"]).where(F.col("kind") >= len(BASE_KINDS))).select(
        F.col("document.label").cast("double").alias("label"), "features", (F.col("row") % 4 == 0).alias("apart")).cache()
    model = GBTClassifier(maxIter=12, maxDepth=5, seed=3).fit(rows.where("not apart"))
    levels = (model.transform(rows.where("apart")).groupBy(F.floor(chance() * 50).alias("level"))
              .agg(F.sum("label").alias("true"), F.count("*").alias("all")).orderBy(F.desc("level")).collect())
    rows.unpersist()
    true = all_ = 0
    threshold = 1.0
    for level in levels:
        true, all_ = true + level["true"], all_ + level["all"]
        if true >= PRECISION * all_:
            threshold = level["level"] / 50
    return model, threshold


def chance() -> Column:
    return vector_to_array("probability")[1]


def as_vectors(spans: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spans)


def judge(spans: DataFrame, model: GBTClassificationModel, threshold: float) -> DataFrame:
    """Add ``chosen`` to candidates: those of wider kinds that the trees accept and no checked span touches."""
    wide = F.col("kind") >= len(BASE_KINDS)
    judged = model.transform(as_vectors(spans.where(wide))).select(*spans.columns, (chance() >= threshold).alias("likely"))
    both = judged.unionByName(spans.where(~wide | F.isnull("kind")).withColumn("likely", F.lit(False)))
    checked = F.col("valid") & ~wide
    along = Window.partitionBy("row").orderBy("start", "kind")
    before = F.max(F.when(checked, F.col("end"))).over(along.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(checked, F.col("start"))).over(along.rowsBetween(1, Window.unboundedFollowing))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.isnull(after) | (after >= F.col("end")))
    return both.withColumn("chosen", F.col("likely") & apart).drop("likely")


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Count and list the personal data of every document.

    Spans are ``kind:start:end`` in characters, end exclusive, by kind and
    start.  ``base_sha256`` digests those of the checked kinds; ``spans``
    adds what the trees choose.  Null and empty texts have none.
    """
    spans = stored(candidates(docs, docs.columns if keep is None else keep), "personal-data")
    spans = judge(spans, *train_judge(docs.sparkSession))
    checked = F.col("valid") & (F.col("kind") < len(BASE_KINDS))

    def listed(which: Column) -> Column:
        rows = F.sort_array(F.collect_list(F.when(which, F.struct("kind", "start", "end"))))
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(
            ":", F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1), s["start"], s["end"])), ",")

    counts = [F.count_if(checked & (F.col("kind") == i)).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)]
    return (spans.groupBy("row").agg(F.first("document").alias("document"), *counts,
                                     listed(checked).alias("base"), listed(checked | F.col("chosen")).alias("spans"))
            .select("document", *[f"n_{k}" for k in BASE_KINDS], F.sha2("base", 256).alias("base_sha256"), "spans"))
