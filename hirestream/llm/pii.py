"""Removal of personal data and of the words that give it away.

Addresses and numbers have known forms.  What stands around them can reveal
them as well: a name that the corpus shows beside one address only tells it to
whoever reads the name.  Co-occurrence over the whole corpus measures how
surely a word tells the data beside it, and words above the disclosure
thresholds count as personal data wherever they stand.  Everything runs as column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from . import secrets, spans

KINDS = ("email", "ip", "card", "phone")
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Words are runs of letters, marks on them and figures.
LETTER = r"\p{L}\p{M}\p{N}"
WORD, BETWEEN = rf"[{LETTER}]++", rf"[^{LETTER}]++"

#: Characters on either side of a mention in which words are looked at.
CONTEXT_CHARS = 60
#: A word discloses an entity if it stands beside it in so many different contexts, in so large a share of all texts
#: that hold the word, and if both meet more often than by chance.  The log-likelihood ratio of the two being dependent
#: exceeds this value by chance once in a thousand times, however frequent the entity is.
LEAST_CONTEXTS, LEAST_SHARE, LEAST_RATIO = 3, 0.5, 10.83
#: Tables of up to so many rows are sent to every executor, so that the texts joined with them stay where they are.
SENT_ROWS = 200_000


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, 1).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def is_card(value: Column) -> Column:
    return F.when(F.length(digits(value)).between(16, 19), luhn(digits(value))).otherwise(False)


#: pattern, condition on the match, hint that every match contains.
FORMS = {
    "email": (r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda value: F.lit(True), "@"),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
           r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", is_card, r"[0-9](?:[\x20-]?[0-9]){15}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: F.length(digits(value)).between(8, 15), r"\+[0-9]"),
}


def known(text: Column) -> Column:
    """Spans of addresses and numbers, by kind as listed and then by start."""
    return F.concat(*[spans.spans(text, kind, rank, *FORMS[kind]) for rank, kind in enumerate(KINDS)])


def _nearby(text: Column, start: Column, length: Column) -> Column:
    """Whole words within a stretch of text, as spans in that text with the word in lower case.

    A word that the edge of the stretch cuts is left out.
    """
    first = F.greatest(start, F.lit(0))
    piece = F.substring(text, first + 1, length + F.least(start, F.lit(0)))
    last = first + F.length(piece)
    blank = lambda at: ~F.substring(text, at, 1).rlike(f"[{LETTER}]")
    whole = lambda word: ((word["start"] > 0) | (first == 0) | blank(first)) & (
        (first + word["end"] < last) | blank(last + 1))
    return F.transform(F.filter(spans.matches(piece, WORD), whole), lambda word: F.struct(
        (first + word["start"]).alias("start"), (first + word["end"]).alias("end"), F.lower(word["value"]).alias("term")))


def mentions(found: DataFrame) -> DataFrame:
    """One row for each address or number in a text: copy, entity, context (a hash of the words around it), terms."""
    mention = found.where(F.size("known") > 0).select("copy", "text", F.explode("known").alias("m"), "known")
    text, width = F.col("text"), F.lit(CONTEXT_CHARS)
    words = F.concat(_nearby(text, F.col("m.start") - width, width), _nearby(text, F.col("m.end"), width))
    apart = F.filter("words", lambda w: ~spans.overlaps(w, F.col("known")) & w["term"].rlike(r"\p{L}{2}"))
    entity = F.xxhash64("m.kind", F.substring(text, F.col("m.start") + 1, F.col("m.end") - F.col("m.start")))
    return mention.select("copy", "known", entity.alias("entity"), words.alias("words")).select(
        "copy", "entity", F.xxhash64("words.term").alias("context"), F.array_distinct(apart["term"]).alias("terms"))


def _sent(rows: DataFrame) -> DataFrame:
    """The rows, computed once, with the hint to send them to every executor if they are few."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def vocabulary(text: Column) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.transform(F.array_distinct(F.split(text, BETWEEN)), F.lower))


def frequencies(texts: DataFrame) -> DataFrame:
    """Number of different texts (of_term) that hold each term.

    Each of n copies of a text counts as 1/n.  So rows are added up where they
    are read, and only one for each term leaves a task.
    """
    repeated = _sent(texts.groupBy("copy").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
    words = texts.join(repeated, "copy", "left").select(
        (1 / F.coalesce("copies", F.lit(1))).alias("part"), F.explode(vocabulary(F.col("text"))).alias("term"))
    return words.groupBy("term").agg(F.round(F.sum("part")).cast("long").alias("of_term"))


def dependence(together: Column, of_term: Column, of_entity: Column, total: Column) -> Column:
    """Log-likelihood ratio (G) of a term and an entity that meet in ``together`` of ``total`` texts; 0 if that is no more than by chance."""
    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.ln(n)).otherwise(0.0)

    cells = (together, of_term - together, of_entity - together, total - of_term - of_entity + together)
    sides = (of_term, total - of_term, of_entity, total - of_entity)
    ratio = 2 * (sum(map(weight, cells), weight(total)) - sum(map(weight, sides), F.lit(0.0)))
    return F.when(together / of_term > of_entity / total, ratio).otherwise(0.0)


def disclosing(texts: DataFrame, beside: DataFrame) -> DataFrame:
    """Terms above the disclosure thresholds for any entity.

    Everything is counted in different texts, over all of them: a word that is
    common elsewhere does not disclose what it happens to stand beside.
    Contexts are counted once each, so a word of a passage that is copied into
    many texts does not look like a word that keeps coming back.
    """
    pairs = (beside.select("copy", "entity", "context", F.explode("terms").alias("term")).groupBy("term", "entity")
             .agg(F.count_distinct("context").alias("contexts"), F.count_distinct("copy").alias("together"))
             .where(F.col("contexts") >= LEAST_CONTEXTS).checkpoint())
    of_entity = beside.groupBy("entity").agg(F.count_distinct("copy").alias("of_entity"))
    total = texts.agg(F.count_distinct("copy")).first()[0]
    ratio = dependence(F.col("together"), F.col("of_term"), F.col("of_entity"), F.lit(total))
    return (pairs.join(frequencies(texts), "term").join(of_entity, "entity")
            .where((F.col("together") / F.col("of_term") >= LEAST_SHARE) & (ratio >= LEAST_RATIO))
            .select("term").distinct())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each document: doc_id, doc (the whole input row), known and private.

    ``known`` are the spans of addresses and numbers, by kind and start;
    ``private`` adds, as kind ``term``, the words that disclose one of them,
    wherever they stand, also in documents without any address or number.  A
    null text has none; repeated rows stay repeated.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.struct("*").alias("doc"), text.alias("text"), F.xxhash64(text).alias("copy"))
    found = texts.withColumn("known", known(F.col("text")))
    terms = _sent(disclosing(texts, mentions(found).checkpoint()))
    held = _sent(texts.select("copy", F.explode(vocabulary(F.col("text"))).alias("term")).join(terms, "term", "left_semi")
                 .groupBy("copy").agg(F.collect_set("term").alias("terms")))
    words = F.transform(spans.matches(F.col("text"), WORD, holds=lambda word: F.array_contains("terms", F.lower(word))), lambda w: F.struct(
        w["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), w["end"].alias("end"), F.lit("term").alias("kind")))
    apart = F.filter(F.when(F.col("terms").isNotNull(), words).otherwise(spans.none()), lambda word: ~F.exists(
        "known", lambda span: (span["start"] <= word["start"]) & (word["end"] <= span["end"])))
    return found.join(held, "copy", "left").select("doc_id", "doc", "known", F.concat("known", apart).alias("private"))


def sanitize(found: DataFrame) -> DataFrame:
    """The documents of ``find_personal_data`` with all personal data generalised.

    Addresses and numbers become their kind in brackets, and words that
    disclose them ``[term]``; n_chars, if there is one, is brought up to date.
    """
    return secrets.redact(found.select("doc", F.array_sort("private").alias("secrets")))
