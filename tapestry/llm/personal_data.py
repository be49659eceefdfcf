"""Personal data in texts: fixed formats, and candidates judged by boosted trees.

E-mail and network addresses, payment cards and international phone numbers have
formats that settle the matter.  Local phone numbers, account numbers, spelled-out
addresses and secrets do not: a version, an order number or a checksum looks alike.
For these, generators with high recall propose overlapping candidates, and boosted
trees weigh their format and the words before them.  The trees learn from examples
made here, and each kind's threshold is set on examples that the trees did not see.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapestry.llm import boosting

Span = tuple[str, int, int]
BASE = ("email", "ip", "card", "phone")
ADDED = ("account", "address", "number", "secret")
SPANS = "array<struct<kind: string, start: int, end: int>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Candidates by kind.  The first group is the span; repeats are bounded or give nothing back, so long runs cost little.
GENERATORS = {
    "account": re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    "address": re.compile(r"\b([\w.+-]{1,64} ?(?: at |\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?: dot |\(dot\)|\[dot\]) ?[\w-]{1,63}){1,4})\b"),
    "number": re.compile(r"(?<![\w.+-])(\(?[0-9]{1,5}\)?(?:[ ./-]{1,2}[0-9]{1,7}){1,6}|[0-9]{6,15})(?![\w-])"),
    "secret": re.compile(r"(?<![\w/+-])([A-Za-z0-9_+/-]{12,}+={0,2})(?![\w/+-])"),
}
_DOT = re.compile(r" dot |\(dot\)|\[dot\]")
_DOMAIN = re.compile(r"\b(?:com|org|net|edu|gov|info|io|[a-z]{2})$")
CONTEXT = 28
HINTS = [
    re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|reach)\b", re.I),
    re.compile(r"(?:password|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key|credential)s?\W{0,4}$", re.I),
    re.compile(r"\b(?:iban|account|acct|passport|ssn|social security|tax id|licen[cs]e no)\b", re.I),
    re.compile(r"\b(?:order|version|release|isbn|item|page|total|price|date|on|from|since|score|build|model|part|figure|file|commit|checksum|sha1|md5|id)\W{0,3}$", re.I),
    re.compile(r"[=:]\s?[\"']?$"),
]


def _luhn(digits: str) -> bool:
    twice = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Every address, found from its @ outwards; the local part reaches back to the last match."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield "email", start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Spans whose format alone settles them, by kind and start; ends are exclusive."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def candidates(text: str) -> list[Span]:
    """Every span that a generator proposes; those of different kinds may overlap."""
    found = []
    if _DIGIT.search(text):
        found = [(kind, *m.span(1)) for kind in ("account", "number", "secret") for m in GENERATORS[kind].finditer(text)]
        found = [x for x in found if x[0] != "secret" or _DIGIT.search(text, x[1], x[2])]
    if _DOT.search(text):
        found += [("address", *m.span(1)) for m in GENERATORS["address"].finditer(text)]
    return found


def features(text: str, span: Span) -> list[float]:
    """The candidate's format, and hints in the words before it."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - CONTEXT) : start]
    n, groups = len(value), re.findall(r"[0-9]+", value)
    digits = sum(map(len, groups))
    upper, lower = sum(c.isupper() for c in value), sum(c.islower() for c in value)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    sizes = [len(g) for g in groups[:4]] + [0] * (4 - len(groups[:4]))
    shape = [n, digits, digits / n, upper / n, lower / n, changes / n, len(set(value)) / n, len(groups), *sizes]
    marks = [value.count(c) for c in "-/. ("]
    return [*shape, *marks, bool(_DOMAIN.search(value)), *(bool(h.search(before)) for h in HINTS), *(kind == k for k in ADDED)]


def _examples(draw: random.Random, count: int) -> Iterator[tuple[str, str, int]]:
    """(text before, value, label): invented personal data and look-alikes in equal parts."""
    pick = lambda alphabet, low, high=None: "".join(draw.choices(alphabet, k=draw.randint(low, high or low)))
    digit, hexa, capital, letter = "0123456789", "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    d = lambda n: pick(digit, n)
    word = lambda: pick(letter, 2, 9)
    one = draw.choice
    good = [
        lambda: (one(["call ", "phone: ", "tel. ", "mobile ", "fax "]), one([f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"0{d(2)} {d(7)}", f"0{d(3)}/{d(6)}", f"{d(2)} {d(2)} {d(2)} {d(2)} {d(2)}"])),
        lambda: (word() + " ", f"({d(3)}) {d(3)}-{d(4)}"),
        lambda: (one(["ssn ", "SSN: ", "social security ", word() + " "]), f"{d(3)}-{d(2)}-{d(4)}"),
        lambda: (one(["IBAN ", "account ", word() + " "]), pick(capital, 2) + d(2) + one(["", " "]).join(["", *(d(4) for _ in range(one([3, 4, 5])))])),
        lambda: (one(["password=", "token = \"", "secret: ", "api_key=", "pwd: ", "access key "]), one([pick(hexa, 12, 64), pick(letter + capital + digit, 12, 48) + d(1)])),
        lambda: (one(["", word() + " ", "key "]), "AKIA" + pick(capital + digit, 15) + d(1)),
        lambda: (one(["write to ", "contact ", word() + " "]), f"{word()}{one([' at ', ' (at) ', '[at]'])}{word()}{one([' dot ', '(dot)', '[dot]'])}{one(['com', 'org', 'net', 'de'])}"),
    ]
    bad = [
        lambda: (one(["on ", "from ", "since ", word() + " "]), one([f"20{d(2)}-{d(2)}-{d(2)}", f"{d(2)}/{d(2)}/20{d(2)}", f"{d(1)}.{d(2)}.20{d(2)}"])),
        lambda: (one(["version ", "release ", "build ", word() + " "]), one([f"{d(1)}.{d(1)}.{d(2)}", f"{d(1)}.{d(1)}", d(6)])),
        lambda: (one(["order ", "item ", "id ", "total ", "part ", word() + " "]), one([d(6), d(8), d(10), f"{d(3)}-{d(4)}", f"{d(2)}-{d(2)}"])),
        lambda: ("isbn ", f"978-{d(1)}-{d(4)}-{d(4)}-{d(1)}"),
        lambda: (one(["commit ", "sha1 ", "md5 ", "checksum ", "file "]), pick(hexa, 16, 40) + d(1)),
        lambda: (word() + " ", "-".join(word() for _ in range(3)) + "-" + d(one([1, 2, 4]))),
        lambda: (word() + " ", one([f"{word()}_{word()}_{d(2)}", pick(letter, 12, 22) + d(1)])),
        lambda: (one(["arrive ", "we met ", word() + " "]), f"{word()} at {word()} dot {word()}"),
        lambda: (word() + " ", f"{d(1)} {d(3)} {d(3)}"),
    ]
    for k in range(count):
        before, value = one(bad if k % 2 else good)()
        yield f"{word()} {word()} {before}", value, 1 - k % 2


@cache
def model(examples: int = 12_000) -> tuple[boosting.Forest, dict[str, float]]:
    """The trees, and for each kind the least threshold with 98 % precision on unseen examples."""
    rows, labels = [], []
    for before, value, label in _examples(random.Random(17), examples):
        text = f"{before}{value} and"
        for span in candidates(text):
            if span[2] > len(before):
                rows.append((span[0], features(text, span)))
                labels.append(label * (span[1:] == (len(before), len(before) + len(value))))
    x, y = np.array([r for _, r in rows], float), np.array(labels, float)
    half = np.arange(len(x)) % 2 == 0
    trees = boosting.fit(x[half], y[half])
    p, kinds, thresholds = trees.probability(x[~half]), np.array([k for k, _ in rows])[~half], {}
    for kind in ADDED:
        own = kinds == kind
        order = np.argsort(-p[own], kind="stable")
        precision = np.cumsum(y[~half][own][order]) / np.arange(1, own.sum() + 1)
        sure = np.flatnonzero(precision >= 0.98)
        thresholds[kind] = max(0.5, float(p[own][order][sure[-1]])) if len(sure) else 1.0
    return trees, thresholds


def spans(text: str, trees: boosting.Forest, thresholds: dict[str, float]) -> list[Span]:
    """Base spans, then the likeliest candidates that overlap none chosen before."""
    found = base_spans(text)
    proposed = candidates(text)
    if proposed:
        p = trees.probability(np.array([features(text, s) for s in proposed], float))
        sure = sorted((-v, s) for v, s in zip(p, proposed) if v >= thresholds[s[0]])
        taken = np.zeros(len(text) + 1, bool)
        for _, start, end in found:
            taken[start:end] = True
        for _, (kind, start, end) in sure:
            if not taken[start:end].any():
                taken[start:end] = True
                found.append((kind, start, end))
    order = {k: i for i, k in enumerate(BASE + ADDED)}
    return sorted(found, key=lambda s: (order[s[0]], s[1]))


def find(docs: DataFrame) -> DataFrame:
    """doc_id, text and the spans (kind, start, end) of every row, by kind and start.

    Positions are code points.  Null and empty texts have no spans.  Repeated rows give
    equal results.  An empty table gives no rows.
    """
    trees, thresholds = model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in spans(t.as_py() or "", trees, thresholds)] for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["text"], pa.array(found, kind)], names=["doc_id", "text", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, f"doc_id long, text string, spans {SPANS}")


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping ones the later stays."""
    order = F.reverse(F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))))
    start = F.struct(F.lit("").alias("tail"), F.char_length(text).alias("at"))
    part = lambda a, b: F.substring(text, a + 1, F.greatest(b - a, F.lit(0)))
    step = lambda state, s: F.when(s["end"] > state["at"], state).otherwise(
        F.struct(F.concat(F.lit("["), s["kind"], F.lit("]"), part(s["end"], state["at"]), state["tail"]).alias("tail"), s["start"].alias("at"))
    )
    return F.aggregate(order, start, step, lambda state: F.concat(part(F.lit(0), state["at"]), state["tail"]))
