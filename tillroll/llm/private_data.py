"""Finding and removing personal data, and the words that give it away.

Emails, network addresses, card and phone numbers are found by their form. A
word that keeps appearing in the documents of one address or number reveals it
even after that is masked, so co-occurrence over the whole corpus decides which
other words of those documents go too: a word ``t`` discloses an entity ``e`` by
``PMI(e, t) / IC(e)``, the share of the entity's information that knowing the
word gives away. Words above one threshold are generalised, above a second one
removed. Everything is built from SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table

# The order of kinds that start at the same place.
KINDS = ["email", "ip", "card", "phone", "term"]

# A run of local-part characters is tried once, from its start or from the end
# of the match before; dots that cannot join two labels are made "_" beforehand,
# so that the domain is one plain character class.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+"
_LOOSE_DOT = r"\.(?![A-Za-z0-9-])|(?<![A-Za-z0-9-])\."
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Blanks and hyphens that do not join two digits are made "x" beforehand.
_CARD = r"[0-9][0-9 -]*+"
_LOOSE_JOINT = r"[ -](?![0-9])|(?<![0-9])[ -]"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Where a run of letters begins or ends.
_BORDER = r"(?<=\p{L})(?=\P{L})|(?<=\P{L})(?=\p{L})"
WORD_LETTERS = 4


@dataclass(frozen=True)
class Disclosure:
    """How words in the documents of an entity are judged.

    The share of a word's documents that hold the entity is taken at the lower
    end of its 95 % confidence interval (Wilson), ``deviations`` standard
    deviations down. So a word seen once counts, but for less than one seen many
    times, and words that met the entity by chance rarely pass.
    """

    deviations: float = 1.96
    generalise_from: float = 0.6
    remove_from: float = 0.9


def _matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` with their places: array of (start, end, found)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    # start of match i: all pieces up to i and all matches before it
    sizes = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("own")))
    ends = F.aggregate(sizes, F.array(F.lit(0)), lambda done, s: F.concat(
        done, F.array(F.element_at(done, -1) + s["gap"] + s["own"])))
    return F.zip_with(F.slice(ends, 2, F.size(found)), found, lambda end, match: F.struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("found")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weighed(index: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - index, F.lit(1)).cast("int")
        return F.when(index % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, index: total + weighed(index)) % 10 == 0


def base_spans(text: Column) -> Column:
    """Emails, addresses, cards and phones of a text, in order: array of (start, rank, end, kind, value).

    Places count code points from 0; the end is exclusive.
    """
    none = F.expr("array()").cast("array<struct<start:int,end:int,found:string>>")

    def card(found: Column) -> Column:
        return F.when(F.length(_digits(found)).between(12, 19), _luhn(_digits(found))).otherwise(False)

    def address(found: Column) -> Column:
        parts = F.transform(F.split(found, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))

    emails = F.when(text.contains("@"), _matches(F.regexp_replace(text, _LOOSE_DOT, "_"), _EMAIL)).otherwise(none)
    addresses = F.when(text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
                       F.filter(_matches(text, _IP), lambda m: address(m["found"]))).otherwise(none)
    cards = F.when(text.rlike(r"[0-9](?:[ -]?[0-9]){11}"),
                   F.filter(_matches(F.regexp_replace(text, _LOOSE_JOINT, "x"), _CARD),
                            lambda m: card(m["found"]))).otherwise(none)
    phones = F.when(text.rlike(r"\+[0-9]"),
                    F.filter(_matches(text, _PHONE), lambda m: F.length(_digits(m["found"])).between(9, 15))
                    ).otherwise(none)

    def tagged(spans: Column, kind: str) -> Column:
        value = (lambda m: F.lower(m["found"])) if kind in ("email", "ip") else (lambda m: _digits(m["found"]))
        return F.transform(spans, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"),
            F.lit(kind).alias("kind"), value(m).alias("value")))

    return F.array_sort(F.concat(tagged(emails, "email"), tagged(addresses, "ip"),
                                 tagged(cards, "card"), tagged(phones, "phone")))


def _terms(text: Column) -> Column:
    """The distinct words of a text in lower case, without short ones."""
    words = F.filter(F.split(text, r"\P{L}+"), lambda word: F.length(word) >= WORD_LETTERS)
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def _word_places(texts: DataFrame) -> DataFrame:
    """Every word of ``texts`` (``copy``, ``text``) that is not short: ``copy``, ``start``, ``end``, ``term``."""
    pieces = texts.select("copy", F.posexplode(F.split("text", _BORDER)).alias("place", "piece"))
    before = Window.partitionBy("copy").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (pieces.withColumn("end", F.sum(F.length("piece")).over(before).cast("int"))
            .where((F.length("piece") >= WORD_LETTERS) & F.col("piece").rlike(r"^\p{L}"))
            .select("copy", (F.col("end") - F.length("piece")).alias("start"), "end", F.lower("piece").alias("term")))


def disclosing_terms(held: DataFrame, documents: DataFrame, rule: Disclosure) -> DataFrame:
    """Words that disclose an entity of their text.

    ``held`` has the distinct texts with entities: ``copy``, ``text``, ``base``
    and ``n``, the rows that have the text; ``documents`` the ``text`` of the
    whole corpus. Returns ``copy``, ``term`` and ``disclosure``, the largest of
    the text's entities. All counts are of rows, so copies of a text count as
    often as they occur.
    """
    entity = F.transform("base", lambda span: F.concat_ws(":", span["kind"], span["value"]))
    named = held.select("copy", "n", F.explode(F.array_distinct(entity)).alias("entity"))
    # Entities that lie in the same texts have the same counts and are judged as one.
    sets = named.groupBy("entity").agg(F.sum("n").alias("n_entity"),
                                       F.sum(F.xxhash64("copy").cast("decimal(38,0)")).alias("who"))
    groups = named.join(sets, "entity").select("copy", "n", "who", "n_entity").distinct()
    near = groups.join(held.select("copy", F.explode(_terms(F.col("text"))).alias("term")), "copy")
    pairs = near.groupBy("who", "n_entity", "term").agg(F.sum("n").alias("n_both"))
    terms = (documents.select(F.explode(_terms(F.col("text"))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("n_term")))
    total = documents.count()
    common = F.col("n_entity") / float(max(total, 1))
    both, other, square = F.col("n_both"), F.col("n_term") - F.col("n_both"), rule.deviations ** 2
    spread = rule.deviations * F.sqrt(both * other / F.col("n_term") + square / 4)
    given_word = (both + square / 2 - spread) / (F.col("n_term") + square)
    information, mutual = -F.log(common), F.log(given_word / common)
    judged = (pairs.join(terms, "term")
              .select("who", "n_entity", "term",
                      F.when(information > 0, mutual / information).otherwise(0.0).alias("disclosure"))
              .where(F.col("disclosure") >= rule.generalise_from))
    return near.join(judged, ["who", "n_entity", "term"]).groupBy("copy", "term").agg(
        F.max("disclosure").alias("disclosure"))


def private_spans(documents: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """Personal data of every document, and the words that disclose it.

    Returns one row per input row: ``doc_id``, ``copy`` (a hash of the text,
    which tells rows apart that repeat a ``doc_id``), ``base`` and ``spans``,
    arrays of (``start``, ``rank``, ``end``, ``kind``, ``value``) in order of
    start and kind. ``spans`` holds ``base`` and spans of kind ``term``, whose
    value is ``generalise`` or ``remove``: every place of a disclosing word in
    the text, outside ``base``. A null or empty text has empty arrays. Other
    columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("doc_id", F.xxhash64("text").alias("copy"), "text", base_spans(F.col("text")).alias("base"))
    found = found.withColumn("text", F.when(F.size("base") > 0, F.col("text"))).checkpoint()
    held = (found.where("text IS NOT NULL").groupBy("copy")
            .agg(F.first("text").alias("text"), F.first("base").alias("base"), F.count("*").alias("n")).checkpoint())
    value = F.when(F.col("disclosure") >= rule.remove_from, "remove").otherwise("generalise")
    terms = (_word_places(held).join(disclosing_terms(held, texts, rule), ["copy", "term"])
             .groupBy(F.col("copy").alias("term_copy")).agg(F.collect_list(F.struct(
                 "start", F.lit(KINDS.index("term")).alias("rank"), "end", F.lit("term").alias("kind"),
                 value.alias("value"))).alias("terms")))
    joined = found.join(terms, F.col("copy") == F.col("term_copy"), "left")
    outside = F.filter("terms", lambda term: ~F.exists("base", lambda span: (
        span["start"] < term["end"]) & (span["end"] > term["start"])))
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", outside)))
    return joined.select("doc_id", "copy", "base", spans.alias("spans"))


def sanitised(documents: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """``doc_id`` and ``text`` with personal data masked as ``<kind>``.

    Disclosing words become ``<term>`` or are removed. Of overlapping spans,
    the first mask covers what it reaches and later ones the rest. A null text
    stays null.
    """
    spans = private_spans(documents, rule).select(
        F.col("doc_id").alias("span_doc"), F.col("copy").alias("span_copy"), "spans").where(
        F.size("spans") > 0).dropDuplicates(["span_doc", "span_copy"])
    joined = documents.select("doc_id", "text").join(
        spans, F.col("doc_id").eqNullSafe(F.col("span_doc"))
        & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("span_copy")), "left")
    text = F.col("text")
    start = F.struct(F.lit("").alias("made"), F.lit(0).alias("upto"))

    def step(done: Column, span: Column) -> Column:
        mask = F.when(span["value"] == "remove", "").otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
        gap = F.substring(text, done["upto"] + 1, F.greatest(span["start"] - done["upto"], F.lit(0)))
        return F.struct(
            F.when(span["end"] <= done["upto"], done["made"]).otherwise(F.concat(done["made"], gap, mask)).alias("made"),
            F.greatest(done["upto"], span["end"]).alias("upto"))

    masked = F.aggregate("spans", start, step, lambda done: F.concat(
        done["made"], F.substring(text, done["upto"] + 1, F.length(text))))
    return joined.select("doc_id", F.when(F.col("spans").isNull(), text).otherwise(masked).alias("text"))


def document_private_data(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Personal data in ``documents``: counts by kind, a digest of the plain spans, and all spans.

    A span is written ``kind:start:end``; spans are joined by commas.
    """
    def written(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return private_spans(read_table(spark, warehouse, "documents")).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(written("base"), 256).alias("base_sha256"),
        written("spans").alias("spans"))
