"""Find secrets in texts: known forms first, then strings too random to be words.

Everything is a column expression. Known forms are matched by pattern. Other candidate strings are
scanned with a sliding window whose character counts, and with them its Shannon entropy, are
updated as one character enters and another leaves; strings on the allow-list don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the group and least length that make a match a secret.
KNOWN = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),  # a run of hex digits is matched whole, so shorter ones can be skipped at once
)
WINDOW = 20  # characters whose entropy is measured together
#: Character class, what a candidate of the class looks like, and the bits per character of a window
#: from which it counts as random.
CLASSES = (
    ("hex_entropy", r"\b(?=[0-9A-F]*[0-9])(?=[0-9A-F]*[A-F])[0-9A-F]{20,}\b", 3.0),
    ("base64_entropy", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}", 3.7),
)
#: Strings that look random but are known to be harmless.
ALLOWED = (
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",  # UUIDs
    r"(?i)0123456789|abcdefghij",
)
_SPAN = "array<struct<start:int,place:int,end:int,kind:string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right without overlap, as structs of ``start``, ``end`` (code
    points, end exclusive) and ``value``, the text of ``group``.

    The pieces between the matches and the matches themselves, added up, give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        match = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(match)).alias("out"))

    # The last gap has no match behind it.
    parts = F.filter(parts, lambda p: p["found"].isNotNull())
    listed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("out")), add, lambda s: s["out"])
    return F.when(text.rlike(pattern), listed).otherwise(none)


def peak_entropy(value: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``width`` characters in a row of
    an ASCII string; 0 for a shorter one."""
    part = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    pairs = F.transform(codes, lambda c, i: F.struct(c.alias("new"), F.get(codes, i - width).alias("old"), i.alias("i")))

    def slide(state: Column, step: Column) -> Column:
        counts, new, old = state["counts"], step["new"], F.coalesce(step["old"], F.lit(-1))
        n_new, n_old = F.get(counts, new), F.coalesce(F.get(counts, old), F.lit(0))
        gain = F.when(new == old, 0.0).otherwise(part(n_new + 1) - part(n_new) + part(n_old - 1) - part(n_old))
        total = state["total"] + gain
        moved = F.transform(counts, lambda n, c: n + (c == new).cast("int") - (c == old).cast("int"))
        entropy = F.log2(F.lit(float(width))) - total / width
        best = F.when(step["i"] >= width - 1, F.greatest(state["best"], entropy)).otherwise(state["best"])
        return F.struct(moved.alias("counts"), total.alias("total"), best.alias("best"))

    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    return F.aggregate(pairs, start, slide, lambda s: s["best"])


def _spans(found: Column, kind: str, place: int) -> Column:
    as_span = lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"), F.lit(kind).alias("kind")
    )
    return F.transform(found, as_span).cast(_SPAN)


def _known(text: Column, place: int) -> Column:
    kind, pattern, group, least = KNOWN[place]
    return _spans(F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least), kind, place)


def _random(text: Column, place: int, allowed: tuple[str, ...]) -> Column:
    kind, pattern, bits = CLASSES[place]
    harmless = "|".join(f"(?:{a})" for a in allowed) or "(?!)"
    counts = lambda m: ~m["value"].rlike(harmless) & (peak_entropy(m["value"]) >= bits)
    return _spans(F.filter(matches(text, pattern), counts), kind, len(KNOWN) + place)


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with two columns of spans, each a struct of ``start``, ``place``, ``end`` and ``kind`` in
    order of start and kind: ``known`` has the matches of ``KNOWN``; ``secrets`` has these and the
    random strings that don't overlap them. A null text is an empty one. Columns with these names
    are replaced."""
    text = F.coalesce("text", F.lit(""))
    known = [_known(text, i) for i in range(len(KNOWN))]
    random = [_random(text, i, allowed) for i in range(len(CLASSES))]
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return docs.withColumn("known", F.array_sort(F.concat(*known))).withColumn(
        "secrets", F.array_sort(F.concat("known", F.filter(F.concat(*random), apart)))
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many secrets of each known form it holds, a digest of their spans,
    and all spans as ``kind:start:end``."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    n = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *(n(kind).alias(f"n_{kind}") for kind, *_ in KNOWN),
        F.sha2(joined("known").cast("binary"), 256).alias("base_sha256"), joined("secrets").alias("spans"),
    )
