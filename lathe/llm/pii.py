"""Personal data in texts: fixed formats, and look-alikes that boosted trees accept.

Generators with high recall propose spans that may overlap.  Features of their
format and of the words around them go to gradient-boosted trees, which learn
from the proposals that a fixed format confirms.  The threshold is the lowest
that keeps the wanted precision on proposals left out of the training.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import bounded_sample, stored
from lathe.llm.spans import FOUND, SPANS, as_spans, bound, cut, in_pieces, located, running

#: An address starts where a run of its characters starts, or where the match before it ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: Anything that could be personal data: a word around an @, and a longer run of digits with usual separators.
PROPOSALS = (r"(?<![^\s@])[^\s@]++@[^\s@]++", r"(?<![A-Za-z0-9+])[+(]?[0-9](?:[\x20().:/-]{0,2}[0-9])++(?![A-Za-z0-9])")
HINTS = r"(?i)\b(?:mail|e-?mail|contact|write|phone|tel|call|mobile|fax|card|visa|account|address|born|passport|server|host|ip)\b"
AROUND = 40


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the check of card numbers."""
    backwards = F.reverse(number)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, 1).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def small(part: Column) -> Column:
    """Whether a string of digits is at most 255."""
    short = F.ltrim(part, F.lit("0"))
    return (F.length(short) < 3) | ((F.length(short) == 3) & (short <= "255"))


def fixed_formats(text: Column) -> dict[str, Column]:
    """Matches of each kind that keep to its rule; a failing match is dropped, not shortened."""
    ip = F.filter(located(text, IP), lambda m: F.forall(F.split(m["value"], r"\."), small))
    card = F.filter(located(text, CARD), lambda m: F.length(digits(m["value"])).between(16, 19))
    phone = F.filter(located(text, PHONE), lambda m: F.length(digits(m["value"])).between(8, 15))
    return {"email": located(text, EMAIL), "ip": ip, "card": F.filter(card, lambda m: luhn(digits(m["value"]))), "phone": phone}


def proposals(text: Column, known: Column) -> Column:
    """Proposed spans with their surroundings, and whether they touch a known span."""
    found = F.filter(F.concat(*[located(text, p) for p in PROPOSALS]), lambda m: F.length(m["value"]) >= 6)

    def taken(spans: Column) -> Column:
        """A text as long as ``text`` up to the last known span, with a 1 wherever one lies."""
        ends = F.concat(F.array(F.lit(0).cast("bigint")), running(F.transform(spans, lambda s: s["end"]), F.greatest))
        return F.array_join(F.zip_with(spans, F.slice(ends, F.lit(1), F.size(spans)), lambda s, at: F.concat(
            F.repeat(F.lit("0"), F.greatest(s["start"] - at, F.lit(0)).cast("int")), F.repeat(F.lit("1"), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0)).cast("int")))), "")

    def described(whole: Column) -> Column:
        size = whole["length"]
        return F.transform(whole["found"], lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
            cut(whole["pieces"], F.greatest(m["start"] - AROUND, F.lit(0)), m["start"]).alias("before"),
            cut(whole["pieces"], m["end"], F.least(m["end"] + AROUND, size)).alias("after"),
            F.contains(cut(whole["taken"], m["start"], m["end"]), F.lit("1")).alias("known"),
        ))

    whole = F.struct(found.alias("found"), in_pieces(text).alias("pieces"), in_pieces(bound(F.array_sort(known), taken)).alias("taken"), F.char_length(text).cast("bigint").alias("length"))
    return F.when(F.size(found) > 0, bound(whole, described)).otherwise(F.array())


def features(proposed: DataFrame) -> DataFrame:
    """Format and context of each proposal, as numbers; a plus sign is not looked at, as that alone gives known phones away."""
    value = F.ltrim(F.col("value"), F.lit("+"))
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    columns = {
        "_length": F.least(F.length(value), F.lit(100)), "_digits": F.least(F.length(digits(value)), F.lit(100)), "_letters": F.least(count("[A-Za-z]"), F.lit(100)),
        "_at": count("@"), "_dots": F.least(count(r"\."), F.lit(20)), "_blanks": F.least(count(r"\s"), F.lit(20)), "_dashes": F.least(count("-"), F.lit(20)),
        "_brackets": count("[()]"), "_groups": F.least(F.size(F.split(value, "[^0-9A-Za-z]+")), F.lit(20)),
        "_longest": F.array_max(F.transform(F.split(value, "[^0-9]+"), lambda g: F.least(F.length(g), F.lit(50)))),
        "_hint_before": F.col("before").rlike(HINTS), "_hint_after": F.col("after").rlike(HINTS),
        "_sign_before": F.col("before").rlike(r"[=:#$/_\"'-]\s?$"), "_digit_near": F.col("before").rlike(r"[0-9]\s?$") | F.col("after").rlike(r"^\s?[0-9]"),
    }
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(proposed.withColumns({k: v.cast("double") for k, v in columns.items()})).drop(*columns)


def accepted(proposed: DataFrame, most: int = 5000, precision: float = 0.95) -> DataFrame:
    """The proposals that touch no known span and that the trees accept.

    A third of all proposals, chosen by a hash, sets the threshold, so precision
    is that on the table's own mix of classes.  Of the others the trees see at
    most ``most`` of each class.  Without examples of both nothing is accepted.
    """
    described = features(proposed).withColumn("label", F.col("known").cast("double"))
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "value", "before"), F.lit(3)) == 0
    fit_on = stored(bounded_sample(described.filter(~held_out), "label", ["value", "before", "start"], most).select("features", "label"), "proposals")
    if fit_on.select("label").distinct().count() < 2:
        return proposed.limit(0)
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(fit_on)
    chance = F.round(vector_to_array("probability")[1], 3)
    # At most 1001 rows, one for each rounded probability.
    curve = model.transform(described.filter(held_out)).groupBy(chance.alias("p")).agg(F.sum("label").alias("right"), F.count("label").alias("all")).orderBy(F.desc("p")).collect()
    threshold, right, every = 2.0, 0.0, 0
    for row in curve:
        right, every = right + row["right"], every + row["all"]
        if right >= precision * every:
            threshold = row["p"]
    new = model.transform(described.filter(~F.col("known")))
    return new.filter(chance >= threshold).select(*proposed.columns)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, a list of spans for each of KINDS, and ``more`` spans that the trees add.

    Spans count code points.  Null and empty texts have none; documents with
    the same text get the same spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    possible = whole.rlike("[0-9@]")
    none = F.array().cast(FOUND)
    found = docs.select(
        F.col(key).alias("_key"), F.when(possible, whole).alias("_text"),
        # Documents without candidates need no text to meet theirs; their own key spreads them.
        F.when(possible, F.md5(whole)).otherwise(F.concat(F.lit("-"), F.coalesce(F.col(key).cast("string"), F.lit("")))).alias("_same"),
    )
    found = found.select("*", *[F.when(F.col("_text").isNotNull(), c).otherwise(none).alias(k) for k, c in fixed_formats(F.col("_text")).items()])
    found = found.withColumn("_proposed", F.when(F.col("_text").isNotNull(), proposals(F.col("_text"), F.concat(*KINDS))))
    found = stored(found.drop("_text"), "personal")
    proposed = found.select("_same", F.explode("_proposed").alias("p")).select("_same", "p.*").distinct()
    more = accepted(proposed).groupBy("_same").agg(F.array_sort(F.collect_set(F.struct(
        "start", F.lit(len(KINDS)).alias("rank"), "end", F.lit("likely").alias("kind")))).alias("more"))
    return found.join(more, "_same", "left").select(
        F.col("_key").alias(key), *[as_spans(F.col(k), k, i).alias(k) for i, k in enumerate(KINDS)],
        F.coalesce("more", F.array().cast(SPANS)).alias("more"),
    )
