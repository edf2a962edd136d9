"""Personal data in texts: exact formats, and boosted trees for looser ones.

Two layers find e-mail addresses, IPv4 addresses, payment cards and phone
numbers.  Exact formats with their checks (address parts, check digits, digit
counts) always count.  Beyond them, generous patterns propose further spans,
such as a phone number without country code or an address with its signs
spelled out.  Proposals may overlap.  Gradient-boosted trees score each from its
format and its surroundings, and one that reaches the threshold of its kind
counts as well.

The trees learn from the texts themselves: spans in an exact format, rewritten
in looser ways where they stand, are the positive examples, and other proposals
the negative ones.  Some loose ways to write a number say nothing by themselves:
``123 456 7890`` may be a phone number or a population.  Rewritten so, a span is a
positive example only with a word next to it that tells its kind, and a negative one
without.  A number behind a word such as "part" or "section" is a negative one in any form.  Other proposals in a loose format of their kind may be real and are no
examples.  The threshold of a kind is the lowest score at which examples held back
from training reach ``PRECISION``.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.storage import materialize

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
# Different examples that one task of a fit works on.
TASK_EXAMPLES = 50_000
# Thresholds are multiples of one part in so many.
SCORE_STEPS = 10_000
_SEED = 7

Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is only tried from its first digit: later ones match no better.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

_LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().\-/]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")
_LOOSE_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\x20?\.\x20?)[0-9]{1,3}){3}(?![0-9])")
_LOOSE_EMAIL = re.compile(
    r"[A-Za-z0-9._%+-]{1,64}(?:\x20?[\[(]at[\])]\x20?|\x20at\x20|\x20?@\x20?)[A-Za-z0-9-]{1,63}"
    r"(?:(?:\x20?[\[(]dot[\])]\x20?|\x20dot\x20|\x20?\.\x20?)[A-Za-z0-9-]{1,63}){1,4}",
    re.IGNORECASE,
)
_AT = re.compile(r"[\x20\[(][aA][tT](?=[\x20\])])|@")
_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]+\Z", re.IGNORECASE)
# Ways to spell the signs of an address: at, dot.
_EMAIL_SIGNS = (
    (" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", "."), (" [at] ", "."), ("[at]", "."), (" (at) ", "."), ("(at)", "."),
)
_SPELLED_EMAIL = re.compile(
    "|".join(f"{re.escape(at)}[a-z0-9-]+{re.escape(dot)}[a-z0-9-]" for at, dot in _EMAIL_SIGNS), re.IGNORECASE
)
# Words next to a span that tell its kind.
_CUES = {
    "email": re.compile(r"mail|contact|write|reach", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|\bhost|server|login|\bping\b|gateway", re.IGNORECASE),
    "card": re.compile(r"card|visa|credit|debit|payment", re.IGNORECASE),
    "phone": re.compile(r"phone|\btel|\bcall|\bfax|mobile|\bdial|\btext me|\bring\b|anrufen|llam|appel", re.IGNORECASE),
}
# Such words as examples put them before and behind a span.
_INTRODUCED = {
    "ip": ("The server is ", "Ping ", "IP: ", "log in to host "),
    "phone": ("Call me at ", "Phone: ", "Tel. ", "my mobile is ", "Fax ", "Telefon "),
}
_FOLLOWED = {"ip": (" is the server", " (host)"), "phone": (" (phone)", " is my mobile", ", call me")}
# Words before numbers that are no personal data, and such words as examples have them.
_NUMBERING = re.compile(r"version|licen[cs]e|order|invoice|isbn|section|no\.|#|\bparts?\b|serial|item|model|dated|population|total", re.IGNORECASE)
_NUMBERED = ("part ", "section ", "order ", "version ", "serial ")
_AROUND = 30


def _digits(text: str) -> str:
    return _NO_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Spans in an exact format: leftmost and without overlap within each kind."""
    spans: list[Span] = []
    floor, at = 0, text.find("@")
    while at >= 0:
        local = text[floor:at]
        start = floor + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(("email", start, domain.end()))
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _loose_emails(text: str) -> list[Span]:
    """All that ``_LOOSE_EMAIL`` finds.  It is tried only where a sign follows, not from every letter of the text."""
    spans: list[Span] = []
    floor = 0
    for sign in _AT.finditer(text):
        end = sign.start() - (text[sign.start() - 1 : sign.start()] == " ")
        local = _BEFORE_AT.search(text, max(floor, end - 64), end)
        found = local and _LOOSE_EMAIL.match(text, local.start())
        if found:
            spans.append(("email", *found.span()))
            floor = found.end()
    return spans


def proposed_spans(text: str) -> list[Span]:
    """Everything that might be personal data; spans may overlap."""
    spans: list[Span] = []
    for m in _LOOSE_NUMBER.finditer(text):
        count = len(_digits(m[0]))
        if count <= 15:
            spans.append(("phone", *m.span()))
        if count >= 13:
            spans.append(("card", *m.span()))
    spans += [("ip", *m.span()) for m in _LOOSE_IP.finditer(text)]
    return spans + _loose_emails(text)


def span_features(text: str, span: Span) -> list[float]:
    """Format and surroundings of one proposal."""
    kind, start, end = span
    found, before, after = text[start:end], text[max(0, start - _AROUND) : start], text[end : end + _AROUND]
    digits = _digits(found)
    groups = [len(g) for g in re.findall(r"[0-9]+", found)]
    signs = [float(found.count(s)) for s in ("-", ".", " ", "/", "(", "[", "@")]
    return [
        *[float(kind == k) for k in KINDS],
        float(len(found)),
        float(len(digits)),
        float(len(groups)),
        float(max(groups, default=0)),
        float(groups[-1] if groups else 0),
        float(passes_luhn(digits)) if digits else 0.0,
        float(found.startswith("+")),
        *signs,
        float("dot" in found.lower()),
        float(all(g <= 3 for g in groups)),
        float(before[-1:].isalnum()),
        float(after[:1].isalnum()),
        float(bool(_CUES[kind].search(before))),
        float(bool(_CUES[kind].search(after))),
        float(bool(_NUMBERING.search(before))),
    ]


def _rewritten(kind: str, found: str) -> list[str]:
    """Looser ways to write a span that is in an exact format."""
    if kind == "email":
        # Every other one without digits, which many addresses don't have.
        plain = re.sub(r"[0-9]+", "", found)
        forms = (found, plain if _DOMAIN.fullmatch(plain.partition("@")[2]) and plain[0] != "@" else found)
        split = [forms[i % 2].partition("@") for i in range(len(_EMAIL_SIGNS))]
        return [f"{name}{at}{host.replace('.', dot)}" for (name, _, host), (at, dot) in zip(split, _EMAIL_SIGNS)]
    if kind == "ip":
        return [found.replace(".", "[.]"), found.replace(".", " . ")]
    digits = _digits(found)
    if kind == "card":
        return [sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sign in (".", "/", " - ")]
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    pairs = [digits[-10:][i : i + 2] for i in range(0, 10, 2)]
    return [
        f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}", f"{area} {middle} {last}",
        ".".join(pairs), " ".join(pairs), ".".join(["".join(pairs[:2]), *pairs[2:]]),
    ]


def _needs_cue(kind: str, found: str) -> bool:
    """Whether a number written like this says nothing about its kind by itself."""
    if kind == "phone":
        return "(" not in found and "-" not in found
    return kind == "ip" and " " in found


def _has_cue(text: str, span: Span) -> bool:
    kind, start, end = span
    return bool(_CUES[kind].search(text[max(0, start - _AROUND) : start]) or _CUES[kind].search(text[end : end + _AROUND]))


def _may_be_real(text: str, span: Span) -> bool:
    """Whether a proposal is written like a positive example and nothing around it gives it another meaning."""
    kind, start, end = span
    found = text[start:end]
    if _NUMBERING.search(text[max(0, start - _AROUND) : start]) or (_needs_cue(kind, found) and not _has_cue(text, span)):
        return False
    if kind == "email":
        return bool(_SPELLED_EMAIL.search(found))
    digits = _digits(found)
    plain = {"ip": re.sub(r"[^0-9]+", ".", found), "card": digits, "phone": f"+1{digits}"}[kind]
    return any(known == kind for known, _, _ in exact_spans(plain)) and found in _rewritten(kind, plain)


def _overlaps(a: Span, b: Span) -> bool:
    return a[1] < b[2] and b[1] < a[2]


def examples(text: str) -> list[tuple[list[float], float]]:
    """Features and label of the training examples that one text gives."""
    exact = exact_spans(text)
    rows = [
        (span_features(text, span), 0.0)
        for span in proposed_spans(text)
        if not any(_overlaps(span, known) for known in exact) and not _may_be_real(text, span)
    ]
    for kind, start, end in exact:
        before, after = text[max(0, start - 2 * _AROUND) : start], text[end : end + 2 * _AROUND]
        for i, loose in enumerate(_rewritten(kind, text[start:end])):
            places = [(before, after)]
            if _needs_cue(kind, loose):
                # One of the words that may stand there, by turns.
                turn = start + i
                places.append((before + _INTRODUCED[kind][turn % len(_INTRODUCED[kind])], after))
                places.append((before, _FOLLOWED[kind][turn % len(_FOLLOWED[kind])] + after))
            if kind in _INTRODUCED:
                places.append((before + _NUMBERED[(start + i) % len(_NUMBERED)], after))
            for left, right in places:
                around, place = left + loose + right, (kind, len(left), len(left) + len(loose))
                real = _has_cue(around, place) or not (_needs_cue(kind, loose) or _NUMBERING.search(left[-_AROUND:]))
                rows += [
                    (span_features(around, span), float(real and span[0] == kind))
                    for span in proposed_spans(around)
                    if _overlaps(span, place)
                ]
    return rows


@dataclass
class SpanModel:
    """Boosted trees as nested (feature, threshold, left, right) tuples, and the least score of each kind."""

    trees: list[tuple[float, tuple | float]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, features: list[float]) -> float:
        """Probability that a proposal is personal data."""
        total = 0.0
        for weight, node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if features[node[0]] <= node[1] else node[3]
            total += weight * node
        return 1 / (1 + math.exp(-2 * total))

    def spans(self, text: str) -> list[Span]:
        """Exact spans and the selected proposals, by start and then kind.

        Of overlapping proposals the one with the best score is taken.  None
        replaces or overlaps an exact span.
        """
        taken = exact_spans(text)
        if self.thresholds:
            scored = [
                (self.score(span_features(text, span)), span) for span in proposed_spans(text) if span[0] in self.thresholds
            ]
            for score, span in sorted(scored, key=lambda s: (-s[0], s[1])):
                if score >= self.thresholds[span[0]] and not any(_overlaps(span, other) for other in taken):
                    taken.append(span)
        return sorted(taken, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _exported(node) -> tuple | float:
    """A fitted tree's nodes as plain values."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return int(split.featureIndex()), float(split.threshold()), _exported(node.leftChild()), _exported(node.rightChild())


def _threshold(scored: list[tuple[float, float, int]], precision: float) -> float | None:
    """The lowest score from which on the share of true examples is at least ``precision``.

    ``scored`` has the true and all examples of each score.
    """
    lowest, true, count = None, 0.0, 0
    for score, true_here, count_here in sorted(scored, reverse=True):
        true, count = true + true_here, count + count_here
        if true >= precision * count:
            lowest = score
    return lowest


def fit_span_model(texts: DataFrame, text: str = "text", precision: float = PRECISION) -> SpanModel:
    """Train on the examples that all ``texts`` give.

    Examples with the same features are one row with their number as weight.  Without examples of
    both classes the model selects no proposals, so only exact formats count.
    """

    @F.arrow_udf("array<struct<features:array<double>,label:double>>")
    def found_examples(values: pa.Array) -> pa.Array:
        rows = [[{"features": f, "label": y} for f, y in examples(v.as_py() or "")] for v in values]
        kind = pa.struct([("features", pa.list_(pa.float64())), ("label", pa.float64())])
        return pa.array(rows, pa.list_(kind))

    found = texts.select(F.explode(found_examples.asNondeterministic()(F.col(text))).alias("e")).select("e.*")
    found = found.withColumn("held_back", F.rand(_SEED) < 1 / 3).groupBy("features", "label", "held_back")
    found = materialize(found.agg(F.count("*").alias("examples")), "span-examples")
    training = found.where(~F.col("held_back")).select(array_to_vector("features").alias("features"), "label", F.col("examples").cast("double"))
    if training.select("label").distinct().count() < 2:
        return SpanModel()
    fitted = GBTClassifier(maxIter=30, maxDepth=5, seed=_SEED, weightCol="examples").fit(training.coalesce(1 + found.count() // TASK_EXAMPLES))
    model = SpanModel([(w, _exported(t._call_java("rootNode"))) for w, t in zip(fitted.treeWeights, fitted.trees)])

    @F.arrow_udf("int")
    def step(features: pa.Array) -> pa.Array:
        return pa.array([math.floor(model.score(f) * SCORE_STEPS) for f in features.to_pylist()], pa.int32())

    kind = F.array_position(F.slice("features", 1, len(KINDS)), 1.0).alias("kind")
    steps = found.where("held_back").select(kind, step("features").alias("step"), "label", "examples").groupBy("kind", "step")
    steps = steps.agg(F.sum(F.col("label") * F.col("examples")).alias("true"), F.sum("examples").alias("examples")).collect()
    for i, name in enumerate(KINDS, 1):
        threshold = _threshold([(row.step / SCORE_STEPS, row.true, row.examples) for row in steps if row.kind == i], precision)
        if threshold is not None:
            model.thresholds[name] = max(threshold, 0.5)
    return model


def spans_column(spark: SparkSession, text: Column, model: SpanModel) -> Column:
    """Spans of personal data: ``kind``, ``start``, ``end`` (code points, end exclusive) and ``exact``.

    Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,exact:boolean>>")
    def found(values: pa.Array) -> pa.Array:
        rows = []
        for value in values:
            content = value.as_py() or ""
            spans = shared.value.spans(content)
            exact = set(exact_spans(content)) if spans else ()
            rows.append([{"kind": k, "start": s, "end": e, "exact": (k, s, e) in exact} for k, s, e in spans])
        return pa.array(rows, pa.list_(kind))

    return found.asNondeterministic()(text)


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one mark."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        mark = F.when(span["start"] >= done["end"], F.concat(
            F.substring(text, done["end"] + 1, span["start"] - done["end"]), F.lit("["), F.upper(span["kind"]), F.lit("]")
        )).otherwise("")
        return F.struct(F.concat(done["text"], mark).alias("text"), F.greatest(done["end"], span["end"]).alias("end"))

    whole = F.aggregate(spans, start, add, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
