"""Personal data: certain patterns, and boosted trees for doubtful candidates.

E-mail addresses, IP addresses, card numbers and international phone numbers that
pass their checks are always reported. Generous generators propose further spans
(every stretch of digit groups as long as a phone or card number, spelled-out
addresses, secrets behind a key name). Gradient-boosted trees score each by its format and the words before
it, and spans above a threshold calibrated for precision are added where they do
not overlap what is already found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import map_rows, table

KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always begins at the start of a run of digits; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBERS = re.compile(r"[+(0-9][+0-9().\x20-]{6,}")
_GROUP = re.compile(r"\+?\(?[0-9]+")
_GROUP_BEFORE = re.compile(r"(\+?)[0-9]{1,4}([).\x20-]{1,2})$")
_GROUP_AFTER = re.compile(r"([).\x20-]{1,2})\(?[0-9]")
_SPELLED = re.compile(r"[\[(]\s?at\s?[\])]|(?<=\w) at (?=\w)")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._-")
_AFTER_AT = re.compile(r"\s?[A-Za-z0-9-]{1,40}(?:(?:\s?[\[(]\s?dot\s?[\])]\s?| dot |\.)[A-Za-z]{2,20})+")
_SECRET = re.compile(r"(?i)(?:token|secret|password|passwd|api.?key)\s{0,3}[:=]\s{0,3}[\"']?([^\s\"']{8,})")

# Words before a candidate that speak for a kind, or against all.
CONTEXT = {
    "phone": ("phone", "call", "tel", "mobile", "fax", "dial", "reach"),
    "card": ("card", "visa", "mastercard", "payment", "pay"),
    "email": ("mail", "contact", "write", "address"),
    "against": ("order", "invoice", "isbn", "version", "page", "date", "item", "since", "id", "serial", "between"),
}
CONTEXT_CHARS = 24
FORMAT_CHARS = 200      # of a long span, the format is read from so many characters


def luhn(digits: str) -> bool:
    """Whether a number passes the check-digit test of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans that need no judgement, as (kind number, start, end), in order."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = digits_of(m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def number_spans(text: str, start: int = 0, end: int | None = None) -> list[tuple[int, int, int]]:
    """Every stretch of neighbouring digit groups with 7 to 19 digits; a plus begins a new number."""
    found = []
    for run in _NUMBERS.finditer(text, start, len(text) if end is None else end):
        groups = [(m.start(), m.end(), len(m[0].lstrip("+("))) for m in _GROUP.finditer(text, *run.span())]
        for i, (first, _, _) in enumerate(groups):
            n = 0
            for at, last, digits in (groups[j] for j in range(i, len(groups))):
                n += digits
                if n > 19 or (at > first and text[at] == "+"):
                    break
                if n >= 7:
                    open_only = text[first] == "(" and ")" not in text[first:last]
                    phone = n <= 12 or (n <= 15 and text[first] == "+")
                    found.append((3 if phone else 2, first + open_only, last))
    return found


def overlaps(starts: list[int], upto: list[int], start: int, end: int) -> bool:
    """Whether a span overlaps one of those given by their starts, in order, and how far they reach up to each."""
    before = bisect_left(starts, end)
    return before > 0 and upto[before - 1] > start


def candidate_spans(text: str, certain: list[tuple[int, int, int]] = ()) -> list[tuple[int, int, int]]:
    """Everything that might be personal data besides the certain spans.

    Spans may overlap each other and many are wrong; numbers end where a certain span begins.
    """
    found, others, spans = [], [], sorted(c[1:] for c in certain)
    starts, upto = [s for s, _ in spans], list(accumulate((e for _, e in spans), max))
    for at, start in zip([0, *upto], [*starts, len(text)]):
        if at < start:
            found += number_spans(text, at, start)
    last = 0
    for m in _SPELLED.finditer(text):
        right = _AFTER_AT.match(text, m.end())
        if right:
            start = end = m.start() - (m.start() > 0 and text[m.start() - 1].isspace())
            while start > last and text[start - 1] in _NAME:
                start -= 1
            if start < end:
                others.append((0, start, right.end()))
        last = m.end()
    others += [(4, *m.span(1)) for m in _SECRET.finditer(text)]
    return found + [c for c in others if not overlaps(starts, upto, *c[1:])]


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format of a span and what stands before it."""
    span, before = text[start:min(end, start + FORMAT_CHARS)], text[max(0, start - CONTEXT_CHARS):start].lower()
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    n, words = sum(groups), set(re.findall(r"[a-z]+", before))
    # Digits next to the span: none, apart by blanks, joined by other signs, or a country code.
    left, right = _GROUP_BEFORE.search(text[max(0, start - 7):start]), _GROUP_AFTER.match(text, end)
    return [
        kind == 0, kind == 4, n, len(span), len(groups), groups[0] if groups else 0, groups[-1] if groups else 0,
        max(groups, default=0), "(" in span, "." in span, "-" in span, " " in span, "[" in span or "(" in span,
        bool(re.search(r"\bdot\b", span)), n >= 13 and luhn(digits_of(span)), len(set(span)) / max(1, len(span)),
        len(re.findall(r"[A-Za-z]", span)), span[:1] == "+",
        3 if left and left[1] else 1 + bool(left[2].strip()) if left else 0, 1 + bool(right[1].strip()) if right else 0,
        *(bool(words & set(w)) for w in CONTEXT.values()),
    ]


class BoostedTrees:
    """Gradient boosting of shallow regression trees on the logistic loss."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, least: int = 8):
        self.rounds, self.depth, self.rate, self.least = rounds, depth, rate, least
        self.trees: list[tuple] = []

    def _grow(self, x, gradient, weight, depth):
        value = gradient.sum() / (weight.sum() + 1.0)
        best = (1e-6, None, None)
        for f in range(x.shape[1]) if depth and len(x) >= 2 * self.least else ():
            for cut in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1])):
                left = x[:, f] <= cut
                if self.least <= left.sum() <= len(x) - self.least:
                    gain = sum(gradient[s].sum() ** 2 / (weight[s].sum() + 1.0) for s in (left, ~left))
                    best = max(best, (gain - gradient.sum() ** 2 / (weight.sum() + 1.0), f, cut), key=lambda b: b[0])
        if best[1] is None:
            return (value,)
        left = x[:, best[1]] <= best[2]
        return (best[1], best[2], self._grow(x[left], gradient[left], weight[left], depth - 1),
                self._grow(x[~left], gradient[~left], weight[~left], depth - 1))

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        score = np.zeros(len(x))
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - chance, chance * (1 - chance), self.depth)
            self.trees.append(tree)
            score += self.rate * np.array([self._value(tree, row) for row in x])
        return self

    @staticmethod
    def _value(tree: tuple, row) -> float:
        while len(tree) > 1:
            tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
        return tree[0]

    def chance(self, row) -> float:
        return float(1 / (1 + np.exp(-self.rate * sum(self._value(t, row) for t in self.trees))))


def labelled_examples(n: int, seed: int) -> list[tuple[str, int, int, int, bool]]:
    """Made-up training texts (text, kind, start, end, personal or not); every value is random."""
    rng = np.random.default_rng(seed)

    def digits(k: int) -> str:
        return "".join(map(str, rng.integers(0, 10, k)))

    def pick(options):
        return options[int(rng.integers(len(options)))]

    def letters(k: int) -> str:
        return "".join(map(chr, rng.integers(97, 123, k)))

    def card(length: int = 15) -> str:
        body = digits(length - 1)
        number = next(body + str(c) for c in range(10) if luhn(body + str(c)))
        return pick(["", " ", "-"]).join(number[i:i + 4] for i in range(0, 16, 4)) if length == 16 else number

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return pick([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"0{a} {b}{c}"])

    def international() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return f"+{int(rng.integers(1, 100))} " + pick([f"({a}) {b}-{c}", f"{a} {b}{c}", f"{a}-{b}-{c}", f"{a} {b} {c}"])

    def address() -> str:
        return ".".join(str(int(part)) for part in rng.integers(1, 256, 4))

    def neighbour() -> str:
        return pick([lambda: card(16), lambda: digits(16), international, phone, address])()

    def spelled() -> str:
        at, dot = pick([(" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", " [dot] "), ("(at)", ".")])
        return f"{letters(6)}{pick(['', '.' + letters(4)])}{at}{letters(7)}{dot}{pick(['com', 'org', 'net'])}"

    def signed(parts: int) -> str:
        signs = np.array(sorted(_LOCAL - set(".%+")))
        return ".".join("".join(rng.choice(signs, int(rng.integers(20, 300)))) for _ in range(parts))

    def secret() -> str:
        return pick([digits(6) + letters(5) + digits(7), "".join(pick("0123456789abcdef") for _ in range(32)),
                     signed(1), signed(3)])

    good = [
        (3, ("phone", "call us at", "tel.", "mobile:", "dial", "reach me under", "fax"), phone),
        # These count as personal whatever stands before them, as the certain ones do.
        (3, ("phone", "call us at", "", "order", "id", letters(5)), international),
        (2, ("card", "visa", "payment by card", "pay with"), card),
        (2, ("card", "pay with", "", "order", "id", letters(5)), lambda: card(16)),
        (0, ("mail", "contact", "write to", "address:", "", letters(5)), spelled),
        (4, ("token =", "password:", "api_key =", "secret:"), secret),
    ]
    bad = [
        (3, ("date", "since", "order", "invoice", "page", "item", "between", "id", letters(6), "", "in"),
         lambda: pick([f"20{digits(2)}-0{digits(1)}-1{digits(1)}", digits(9), digits(7), f"{digits(4)} {digits(4)}",
                       f"19{digits(2)}-20{digits(2)}", f"{digits(1)}.{digits(3)}.{digits(3)}", f"{digits(5)}.{digits(4)}",
                       f"{digits(3)}.{digits(3)}.{digits(3)}.{digits(3)}", f"{digits(2)} {digits(2)} {digits(3)} {digits(2)}"])),
        (2, ("order", "isbn", "serial", "invoice", "card", "id", letters(5), "", "in"),
         lambda: next(d for d in iter(lambda: digits(int(rng.integers(13, 19))), None) if not luhn(d))),
        (0, ("was", "stay", "", letters(5), "they met", "write"),
         lambda: f"{letters(int(rng.integers(2, 8)))} at {letters(int(rng.integers(2, 9)))}.{letters(int(rng.integers(2, 9)))}"),
        (4, ("token =", "password:", "secret:"),
         lambda: pick(["required", letters(9), "<your-key>", "********", "changeable,"])),
    ]
    out = []
    for i in range(n):
        personal = i % 2 == 0
        kind, leads, make = pick(good if personal else bad)
        value, lead, rest = make(), f"{letters(5)} {letters(3)} {pick(leads)} ", f" {letters(6)}."
        if kind in (2, 3) and rng.random() < 0.4:
            if rng.random() < 0.5:
                lead += f"{neighbour()} "
            else:
                rest = f" {neighbour()}{rest}"
        out.append((f"{lead}{value}{rest}", kind, len(lead), len(lead) + len(value), personal))
        if personal and kind in (2, 3):
            # Parts of the number, or it with a piece of its neighbour, are wrong.
            text, span = out[-1][0], out[-1][2:4]
            wrong = [c for c in number_spans(text) if c[1] < span[1] and span[0] < c[2] and c[1:] != span]
            if wrong:
                out.append((text, *pick(wrong), False))
        elif kind in (2, 3):
            # Rows of a table or log: neighbouring numbers that are none together, also where
            # the check digit of a card fits by chance.
            for size in (3, 12):
                text = lead + "".join(digits(int(rng.integers(1, 7))) + pick([" ", " ", " ", ".", "-"]) for _ in range(size))
                spans = number_spans(text, len(lead))
                by_chance = [c for c in spans if c[0] == 2 and luhn(digits_of(text[c[1]:c[2]]))]
                out += [(text, *c, False) for c in [*spans[:1], *spans[-1:], *by_chance]]
    return out


@lru_cache(maxsize=2)
def train_judge(examples: int = 3000, precision: float = 0.99) -> tuple[BoostedTrees, tuple[float, ...]]:
    """Trees fitted to two thirds of the made-up examples, and a threshold for each kind.

    The threshold is the lowest at which ``precision`` of the remaining third's spans
    above it are personal, and at least 0.5.
    """
    rows = labelled_examples(examples, seed=5)
    x = np.array([features(*r[:4]) for r in rows], float)
    kinds, y = np.array([r[1] for r in rows]), np.array([r[4] for r in rows], float)
    held = np.arange(len(rows)) % 6 >= 4
    trees = BoostedTrees().fit(x[~held], y[~held])
    bounds = []
    for kind in range(len(KINDS)):
        of = held & (kinds == kind)
        ranked = sorted(zip((trees.chance(r) for r in x[of]), y[of]), reverse=True)
        right = np.cumsum([label for _, label in ranked]) / np.arange(1, len(ranked) + 1)
        good = np.flatnonzero(right >= precision)
        bounds.append(max(0.5, ranked[good[-1]][0]) if len(good) else 1.1)
    return trees, tuple(bounds)


def judged_spans(text: str, judge: tuple[BoostedTrees, tuple[float, ...]]) -> list[tuple[int, int, int, bool]]:
    """All spans of a text as (kind number, start, end, certain), by kind and place.

    Certain spans of different kinds may overlap each other; judged ones overlap nothing.
    """
    trees, bounds = judge
    certain = certain_spans(text)
    rows = [(tuple(features(text, *c)), *c) for c in candidate_spans(text, certain)]
    # Tables of numbers hold many stretches of the same format: each is scored once.
    chances = {row: trees.chance(row) for row in {r[0] for r in rows}}
    likely = [(chances[row], *c) for row, *c in rows if chances[row] >= bounds[c[0]]]
    # Secrets come first: a number inside one must not keep the rest of it in the text.
    likely.sort(key=lambda c: (c[1] == 4, c), reverse=True)
    judged, starts, ends = [], [], []
    for _, kind, start, end in likely:
        if not overlaps(starts, ends, start, end):
            at = bisect_left(starts, start)
            starts.insert(at, start)
            ends.insert(at, end)
            judged.append((kind, start, end))
    return sorted([(*c, True) for c in certain] + [(*c, False) for c in judged])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text: the id and ``spans`` (kind, start, end, certain).

    Offsets count characters, the end is exclusive. A null or empty text has no spans;
    repeated rows and null ids come back as they are; other columns are not read.
    """
    judge = docs.sparkSession.sparkContext.broadcast(train_judge())

    def start():
        return lambda key, text: (key, [dict(kind=KINDS[k], start=s, end=e, certain=c)
                                        for k, s, e, c in judged_spans(text or "", judge.value)])

    kind = dict(docs.select(id_col).dtypes)[id_col]
    return map_rows(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")),
                    f"`{id_col}` {kind}, spans array<struct<kind:string,start:bigint,end:bigint,certain:boolean>>", start)


def redact(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """Replace spans by their kind in brackets; overlapping ones become one, named by the first."""
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e, _ in spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with all personal data replaced by its kind, such as ``[EMAIL]``.

    A null text stays null; all other columns and rows stay as they are.
    """
    judge = docs.sparkSession.sparkContext.broadcast(train_judge())

    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(lambda t: t and redact(t, judged_spans(t, judge.value)))

    return docs.withColumn(text_col, cleaned(F.col(text_col)))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_personal_data(table(spark, tables_dir, "documents", "doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s["certain"])
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(joined(certain).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
