"""Personal data in texts: fixed patterns, then identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers have patterns of
their own.  These finds are seeds.  The word before an identifier is its context, or
that of the identifiers before it if it follows them directly; a
context that mostly introduces known personal data is trusted, and what it introduces
elsewhere is personal data too.  Trust passes between contexts and identifiers for
a few rounds over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialized

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that contexts add.
IN_CONTEXT = "context"

# Possessive repeats and looks behind keep long runs of one character class linear; the
# matches are those of the plain patterns, leftmost and non-overlapping.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Runs of digits too short for a card need no positions.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
#: A word with a digit, ``@`` or ``_`` in it, so that every find of the patterns begins or lies in one.
#: The last word of a text.
_LAST_WORD = r"(?<![^ \t\n\x0B\f\r])([^ \t\n\x0B\f\r]++)[ \t\n\x0B\f\r]*+\z"
_IDENTIFIER = r"(?<![^ \t\n\x0B\f\r])[^ \t\n\x0B\f\r0-9@_]*+[0-9@_][^ \t\n\x0B\f\r]*+"

#: Items that a fold over an array takes at a time.
_SLICE = 256

#: Rounds in which trust passes between contexts and identifiers.
ROUNDS = 3
#: Trust from which a context's identifiers count as personal data.
TRUSTED = 0.9
#: Different identifiers that a trusted context must have introduced.
SUPPORT = 20


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       trusted: float = TRUSTED, support: int = SUPPORT) -> DataFrame:
    """All spans of personal data in every row of ``docs``.

    Returns the id and ``spans``, an array of (``kind``, ``start``, ``end``) in code
    points, end exclusive, ordered by kind as listed in ``KINDS`` (``context`` last),
    then start.  Null and empty texts have none.  Spans of different kinds may overlap.
    Other columns are ignored.
    """
    return _all_spans(docs, id_col, text_col, trusted, support).select(
        F.col("doc_id").alias(id_col), "spans")


def _all_spans(docs: DataFrame, id_col: str, text_col: str, trusted: float, support: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` of every row."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = materialized(texts.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), *(_base_spans(kind).alias(kind) for kind in KINDS),
        _matches(_IDENTIFIER, F.lit(True), context=True).alias("mentions")))
    base = F.concat(*(F.transform(kind, _as_kind(kind)) for kind in KINDS))
    rows = found.select("doc_id", "text_hash", base.alias("base"), "mentions").alias("r")
    added = _by_context(rows, trusted, support).alias("a")
    same = F.expr("r.text_hash = a.text_hash AND r.doc_id <=> a.doc_id")
    return rows.join(added, same, "left").select(
        "r.doc_id", "r.text_hash",
        F.concat("base", F.coalesce("added", F.expr("slice(base, 1, 0)"))).alias("spans"))


def redact(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
           trusted: float = TRUSTED, support: int = SUPPORT) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named for the first.  Rows and columns stay as they
    are.
    """
    spans = (_all_spans(docs, id_col, text_col, trusted, support).where("size(spans) > 0")
             .dropDuplicates(["doc_id", "text_hash"]).alias("found"))
    ordered = F.array_sort(F.transform("found.spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    text = F.col(f"row.{text_col}")
    no_parts = F.array().cast("array<string>")

    def state(at: Column, out: Column, near: Column, near_at: Column) -> Column:
        return F.struct(at.alias("at"), out.alias("out"), near.alias("near"), near_at.alias("near_at"))

    def begin(last: Column, part: Column) -> Column:
        # Only the text up to the slice's last span is searched for its positions.
        size = F.greatest(F.element_at(part, -1)["start"] - last["at"], F.lit(0))
        return state(last["at"], no_parts, F.substring(text, last["at"] + 1, size), last["at"])

    def step(done: Column, span: Column) -> Column:
        before = F.substring(done["near"], done["at"] - done["near_at"] + 1, span["start"] - done["at"])
        name = F.concat(before, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        out = F.when(span["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], F.array(name)))
        return state(F.greatest(done["at"], span["end"]), out, done["near"], done["near_at"])

    def finish(last: Column, parts: Column) -> Column:
        return F.concat(F.array_join(parts, ""), F.substring(text, last["at"] + 1, F.length(text)))

    clean = F.when(F.col("found.spans").isNull(), text).otherwise(
        _fold(ordered, state(F.lit(0), no_parts, F.lit(""), F.lit(0)), begin, step, finish))
    same = F.xxhash64(text).eqNullSafe(F.col("found.text_hash")) & F.col(f"row.{id_col}").eqNullSafe(
        F.col("found.doc_id"))
    return docs.alias("row").join(spans, same, "left").select(
        *(clean.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))


def span_names(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _as_kind(kind: str):
    return lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"])


def _fold(items: Column, start: Column, begin, step, finish) -> Column:
    """Fold an array with a state that gathers an array, ``out``.

    Every addition copies ``out``, so each slice of items fills one of its own:
    ``begin(state, slice)`` empties it, and ``finish`` gets the last state and all of them
    as one array.
    """
    def whole(items: Column) -> Column:
        def add(done: Column, at: Column) -> Column:
            part = F.slice(items, at, F.lit(_SLICE))
            return F.struct(F.aggregate(part, begin(done["last"], part), step).alias("last"),
                            F.concat(done["slices"], F.array(done["last"]["out"])).alias("slices"))

        return F.aggregate(
            _slice_starts(items), F.struct(start.alias("last"), F.array(start["out"]).alias("slices")), add,
            lambda done: finish(done["last"], F.flatten(F.concat(done["slices"], F.array(done["last"]["out"])))))

    return F.transform(F.array(items), whole)[0]


def _slice_starts(items: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SLICE))


def _matches(pattern: str, wanted: Column, context: bool = False) -> Column:
    """Matches of a pattern as (start, end, value).

    If asked, with ``context``, the word before, which a match that ``follows`` another
    directly takes from that one.
    """
    text = F.col("text")
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    kind = "array<struct<start:int,end:int,value:string" + (",context:string,follows:boolean>>" if context else ">>")
    empty = F.array().cast(kind)

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        fields = [start.alias("start"), end.alias("end"), pair["value"].alias("value")]
        word = F.when(pair["word"] == "", done["context"]).otherwise(pair["word"])
        if context:
            fields += [word.alias("context"), (pair["word"] == "").alias("follows")]
        return state(end, F.concat(done["out"], F.array(F.struct(*fields))), word)

    def state(at: Column, out: Column, word: Column) -> Column:
        return F.struct(at.alias("at"), out.alias("out"), word.alias("context"))

    def pair(gap: Column, value: Column) -> Column:
        word = F.lower(F.regexp_extract(gap, _LAST_WORD, 1)) if context else F.lit("")
        return F.struct(F.length(gap).alias("gap"), value.alias("value"), word.alias("word"))

    pairs = F.filter(F.zip_with(gaps, values, pair), lambda p: p["value"].isNotNull())
    found = _fold(pairs, state(F.lit(0), empty, F.lit("")), lambda last, _: state(last["at"], empty, last["context"]),
                  step, lambda _, out: out)
    return F.when(wanted & F.regexp_like(text, F.lit(pattern)), found).otherwise(empty)


def _base_spans(kind: str) -> Column:
    hint = F.contains("text", F.lit(_HINTS[kind])) if kind in _HINTS else F.lit(True)
    found = _matches(_PATTERNS[kind], hint)

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    if kind == "ip":
        return F.filter(found, lambda s: F.forall(
            F.split(s["value"], "[.]"), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3)
            & F.forall(F.split(s["value"], "[.]"), lambda p: F.coalesce(
                F.right(p, F.lit(3)).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.filter(found, lambda s: F.length(digits(s)).between(13, 19) & F.call_function("luhn_check", digits(s)))
    if kind == "phone":
        return F.filter(found, lambda s: F.length(digits(s)).between(9, 15))
    return found


def _by_context(rows: DataFrame, trusted: float, support: int) -> DataFrame:
    """Spans that trusted contexts add: ``doc_id``, ``text_hash`` and ``added``."""
    # The further words of a number with spaces are not identifiers of their own.
    mentions = materialized(rows.where("size(mentions) > 0")
                            .select("doc_id", "text_hash", F.explode(_with_base()).alias("m"))
                            .where("NOT (m.follows AND m.inside)")
                            .select("doc_id", "text_hash", "m.*").drop("inside").where("context <> ''"))
    edges = materialized(mentions.groupBy("context", "value").agg(
        F.count("*").alias("n"), F.max(F.col("seed").cast("double")).alias("seed")))
    scores = edges.select("context", "value", "n", F.col("seed").alias("score"))
    for _ in range(ROUNDS):
        contexts = _trust(scores)
        values = (edges.join(contexts, "context").groupBy("value")
                  .agg(F.greatest(F.max("seed"), F.sum(F.col("n") * F.col("trust")) / F.sum("n")).alias("score")))
        scores = materialized(edges.select("context", "value", "n").join(values, "value"))
    known = _trust(scores).where((F.col("trust") >= trusted) & (F.col("identifiers") >= support))
    return (mentions.where("NOT seed").join(known.select("context"), "context")
            .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct(
                F.lit(IN_CONTEXT).alias("kind"), "start", "end"))).alias("added")))


def _with_base() -> Column:
    """The column ``mentions``, each with whether a base span meets it (``seed``) or began before it (``inside``)."""
    mentions = F.col("mentions")

    def near(at: Column) -> Column:
        first, last = F.get(mentions, at - 1), F.get(mentions, F.least(at + _SLICE - 1, F.size(mentions)) - 1)
        return F.struct(F.slice(mentions, at, F.lit(_SLICE)).alias("part"), F.filter(
            "base", lambda b: (b["start"] < last["end"]) & (b["end"] > first["start"])).alias("base"))

    def compare(slice_: Column) -> Column:
        return F.transform(slice_["part"], lambda m: F.struct(
            *(m[name].alias(name) for name in ("start", "end", "value", "context", "follows")),
            F.exists(slice_["base"], lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"])).alias("seed"),
            F.exists(slice_["base"], lambda b: (b["start"] < m["start"]) & (b["end"] > m["start"])).alias("inside")))

    return F.flatten(F.transform(F.transform(_slice_starts(mentions), near), compare))


def _trust(scores: DataFrame) -> DataFrame:
    """Share of personal data in what each context introduces; one unknown counts against it."""
    return scores.groupBy("context").agg(
        (F.sum("score") / (F.count("*") + 1)).alias("trust"),
        F.sum((F.col("score") >= 1).cast("int")).alias("identifiers"))
