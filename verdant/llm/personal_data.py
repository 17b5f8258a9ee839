"""Personal data in texts: fixed patterns, then a semi-Markov random field for the rest.

The patterns find e-mail and IP addresses, payment cards and telephone numbers. What they
leave is read by a semi-Markov conditional random field. Its candidates are all spans of up to
MOST_TOKENS tokens that hold a digit or an @ sign or are assigned to the name of a secret, as in
"password=". Each is scored as a whole (its shape, length, checksums and what stands before it),
and dynamic programming chooses boundaries and kinds together. Text without a candidate is plain
in every segmentation, so it is searched for candidates but not scored. The weights are learned
from generated examples when a job starts.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.text import map_columns, whole_text

#: In the order in which spans are listed. The last two are found by the random field alone:
#: numbers of accounts, of people and of cards that fail their checksum, and keys, tokens or passwords.
KINDS = ("email", "ip", "card", "phone", "account", "secret")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> list[Span]:
    """Leftmost e-mail addresses. Each is found from its @ sign, so texts without one cost nothing."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns: leftmost and not overlapping within a kind."""
    spans = emails(text)
    if not re.search("[0-9]", text):
        return spans
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


MOST_TOKENS = 12
N_FEATURES = 1 << 12
TOKEN = re.compile(r"\w+|[^\w\s]")
NEAR = 24
_MARK = re.compile("[0-9@]")
_MARK_OR_ASSIGNMENT = re.compile("[0-9@:=]")
#: What names a secret in front of a colon or an equals sign.
_SECRET_NAME = re.compile(
    r"(?i)(?:password|passwd|passphrase|passcode|\bpass|pwd|secret|token|credentials?|\bkey|[_ -]key|apikey)[\"']? ?\Z"
)
NAME_LENGTH = 16


def assigns_secret(text: str, at: int) -> bool:
    """Whether the colon or equals sign at a place follows the name of a secret."""
    return _SECRET_NAME.search(text, max(0, at - NAME_LENGTH), at) is not None


def span_features(text: str, start: int, end: int, before: str, sign: str = "") -> list[int]:
    """Hashed features of a whole span, of the word before it and of the sign that assigns it."""
    span = text[start:end]
    digits, letters = _digits(span), sum(map(str.isalpha, span))
    shape = re.sub(r"a+", "a", re.sub(r"[^\W\d_]", "a", re.sub(r"\d+", lambda m: str(min(len(m[0]), 9)), span)))
    one_token = span.isalnum()
    case = "title" if span.istitle() else "lower" if span.islower() else "upper" if span.isupper() else "mixed"
    if sign and not digits:
        goes_on = not text[end : end + 1].isspace() and text[end + 1 : end + 2].isalnum()
        wide = " " in span
        told = [f"assigned {sign} {case} one {one_token}", f"assigned wide {wide} on {goes_on}", f"assigned {before.lower()}"]
        told.append(f"assigned length {min(len(span) // 4, 5)} wide {wide} on {goes_on}")
        return [xxhash.xxh3_64_intdigest(f) % N_FEATURES for f in told]
    told = [
        f"shape {shape[:20]}",
        f"digits {min(len(digits), 20)} letters {letters > 0}",
        f"long mixed {one_token and len(span) >= 16 and letters > 1 and len(digits) > 1}",
        f"length {min(len(span) // 4, 12)} one {one_token}",
        f"at {span.count('@')} dot {min(span.count('.'), 3)}",
        f"before {before.lower()}",
        f"before {before.lower()} one {one_token} long {len(span) >= 8}",
        f"card {16 <= len(digits) <= 19 and not letters}",
        f"one {one_token} {case} length {min(len(span) // 4, 8)} letters {min(letters, 3)}",
        f"comma {',' in span}",
        f"cut {text[start - 1 : start].isdigit() or text[end : end + 1].isdigit()}",
    ]
    if sign:
        told.append(f"assigned {sign[0]} digits one {one_token}")
    return [xxhash.xxh3_64_intdigest(f) % N_FEATURES for f in told]


def segments(text: str, taken: list[Span] = ()) -> tuple[int, list[tuple[int, int, int, int, list[int]]]]:
    """The tokens' number, and the candidate entities (first token, end token, start, end,
    features): spans with a digit or @ sign or assigned to the name of a secret, without line
    breaks or wide gaps, clear of `taken`."""
    tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
    words = [text[a:b] for a, b in tokens]
    used = bytearray(len(text))
    for _, start, end in taken:
        used[start:end] = b"\1" * (end - start)
    free = [not any(used[a:b]) for a, b in tokens]
    found = []
    signs = {}
    for k, word in enumerate(words):
        if word in ":=" and assigns_secret(text, tokens[k][0]):
            quote = words[k + 1] if words[k + 1 : k + 2] in (['"'], ["'"]) else ""
            signs[k + 1 + len(quote)] = word + quote
    for i, (start, _) in enumerate(tokens):
        if not (words[i][0].isalnum() or words[i] in "+("):
            continue
        before = next((w for w in reversed(words[max(0, i - 4) : i]) if w[0].isalpha()), "")
        sign = signs.get(i, "")
        marked = sign != ""
        for j in range(i, min(len(tokens), i + MOST_TOKENS)):
            if not free[j] or j > i and text[tokens[j - 1][1] : tokens[j][0]] not in ("", " "):
                break
            marked = marked or _MARK.search(words[j]) is not None
            if marked and words[j][-1].isalnum():
                end = tokens[j][1]
                found.append((i, j + 1, start, end, span_features(text, start, end, before, sign)))
    return len(tokens), found


class SegmentModel:
    """Weights of span features by kind, and of one kind following another (0: no entity)."""

    def __init__(self) -> None:
        self.span = np.zeros((N_FEATURES, len(KINDS)))
        self.follow = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def scores(self, found: list) -> np.ndarray:
        return np.array([self.span[f].sum(axis=0) for *_, f in found]).reshape(-1, len(KINDS))

    def learn(self, n_tokens: int, found: list, gold: dict[tuple[int, int], int], rate: float) -> None:
        """One step up the gradient of the log-likelihood of the right segmentation."""
        score = self.scores(found)
        kinds = len(KINDS) + 1
        forward = np.full((n_tokens + 1, kinds), -np.inf)
        backward = np.full((n_tokens + 1, kinds), -np.inf)
        forward[0, 0], backward[n_tokens] = 0, 0
        ends, starts = [[] for _ in range(n_tokens + 1)], [[] for _ in range(n_tokens + 1)]
        for k, (i, j, *_) in enumerate(found):
            ends[j].append((k, i)), starts[i].append((k, j))
        for j in range(1, n_tokens + 1):
            forward[j, 0] = np.logaddexp.reduce(forward[j - 1] + self.follow[:, 0])
            for k, i in ends[j]:
                into = np.logaddexp.reduce(forward[i][:, None] + self.follow[:, 1:], axis=0) + score[k]
                forward[j, 1:] = np.logaddexp(forward[j, 1:], into)
        for i in range(n_tokens - 1, -1, -1):
            ways = [self.follow[:, :1] + backward[i + 1, 0]]
            ways += [self.follow[:, 1:] + score[k] + backward[j, 1:] for k, j in starts[i]]
            backward[i] = np.logaddexp.reduce(np.concatenate(ways, axis=1), axis=1)
        total = np.logaddexp.reduce(forward[n_tokens])
        change = np.zeros_like(self.follow)
        for i in range(n_tokens):
            change[:, 0] -= np.exp(forward[i] + self.follow[:, 0] + backward[i + 1, 0] - total)
        steps = []
        for k, (i, j, _, _, features) in enumerate(found):
            pair = np.exp(forward[i][:, None] + self.follow[:, 1:] + score[k] + backward[j, 1:] - total)
            change[:, 1:] -= pair
            right = np.zeros(len(KINDS))
            if (i, j) in gold:
                right[gold[i, j]] = 1
            steps.append((features, right - pair.sum(axis=0)))
        place, last = 0, 0
        by_start = {i: (j, kind) for (i, j), kind in gold.items()}
        while place < n_tokens:
            place, kind = by_start.get(place, (place + 1, -1))
            change[last, kind + 1] += 1
            last = kind + 1
        self.follow += rate * change
        for features, step in steps:
            self.span[features] += rate * step

    def entities(self, text: str, taken: list[Span] = ()) -> list[Span]:
        """The best segmentation's entities in a short text."""
        n_tokens, found = segments(text, taken)
        if not found:
            return []
        score = self.scores(found)
        best = np.full((n_tokens + 1, len(KINDS) + 1), -np.inf)
        best[0, 0] = 0
        back: dict[tuple[int, int], tuple[int, int, int]] = {}
        ends = [[] for _ in range(n_tokens + 1)]
        for k, (_, j, *_) in enumerate(found):
            ends[j].append(k)
        for j in range(1, n_tokens + 1):
            plain = best[j - 1] + self.follow[:, 0]
            best[j, 0], back[j, 0] = plain.max(), (j - 1, int(plain.argmax()), -1)
            for k in ends[j]:
                i = found[k][0]
                ways = best[i][:, None] + self.follow[:, 1:]
                into = ways.max(axis=0) + score[k]
                for kind in np.flatnonzero(into > best[j, 1:]):
                    best[j, kind + 1] = into[kind]
                    back[j, int(kind) + 1] = (i, int(ways[:, kind].argmax()), k)
        out, at = [], (n_tokens, int(best[n_tokens].argmax()))
        while at[0]:
            i, kind, k = back[at]
            if k >= 0:
                out.append((KINDS[at[1] - 1], found[k][2], found[k][3]))
            at = (i, kind)
        return out[::-1]


def examples(seed: int = 4, n: int = 500) -> list[tuple[str, list[Span]]]:
    """Generated training sentences and their entities. Every value in them is made up."""
    draw = random.Random(seed)

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def some(symbols: str, least: int, most: int) -> str:
        return "".join(draw.choices(symbols, k=draw.randint(least, most)))

    def digits(*lengths: int) -> list[str]:
        return ["".join(draw.choices("0123456789", k=k)) for k in lengths]

    def entity() -> tuple[str, str, str]:
        """The text before an entity, the entity and its kind; without a kind it is none."""
        key = draw.choice(["token", "key", "api_key", "secret", "password", "TOKEN", "Password"])
        named = draw.choice(["password", "passwd", "pwd", "passphrase", "db_password"])
        quote = draw.choice(['"', "'", ""])
        return draw.choice(
            [
                (f"{key} = {quote}", some("0123456789abcdef", 24, 64), "secret"),
                (f"{key}: {quote}", some("0123456789abcdefghijkXYZ", 16, 40) + "7q", "secret"),
                ("", some("0123456789ABCDEF", 32, 64), "secret"),
                ("", some(capitals, 4, 6) + "7" + some(capitals + "234567", 11, 30), "secret"),
                ("", some(capitals, 8, 12) + digits(1)[0] + some(capitals, 7, 12), "secret"),
                (f"{named}={quote}", some("abcdefghijXYZ", 6, 16), "secret"),
                (f"{named}: {quote}", "-".join(some("abcdefghij", 3, 8) for _ in range(draw.randint(2, 4))), "secret"),
                (f"{named}: ", some("abcdefghijklm", 6, 14), "secret"),
                (f"{named.title()}: ", some("abcdefghij", 4, 9).title(), ""),
                (draw.choice(["key: ", "secret: ", "Key: "]), some("abcdefghij", 2, 9), ""),
                ("", "".join(digits(16)), "account"),
                ("", draw.choice(" -").join(digits(4, 4, 4, 4)), "account"),
                ("", "({}) {}-{}".format(*digits(3, 3, 4)), "phone"),
                ("", "+{} {} {}".format(*digits(2, 3, 6)), "phone"),
                ("", f"{some('abcdef.', 3, 8)}x{digits(2)[0]}@mail.example.com", "email"),
                ("", "{}.{}.{}.{}".format(*digits(2, 3, 2, 1)), "ip"),
                (draw.choice(["Version ", "version ", "License ", "v"]), ".".join(digits(1, 1)), ""),
                ("", "-".join(["20" + digits(2)[0], "0" + digits(1)[0], "1" + digits(1)[0]]), ""),
                (draw.choice(["page ", "in ", "No. ", "chapter ", ""]), digits(draw.randint(1, 5))[0], ""),
                ("", ",".join(digits(2, 3, 3)), ""),
                ("in 20", "{}, {},{},{}".format(*digits(2, 1, 3, 3)), ""),
                ("", "-".join(digits(3, 2, 4)), "account"),
                ("", ":".join(digits(2, 2)), ""),
                (draw.choice(["A", "W", "x", "mp"]), digits(1)[0], ""),
            ]
        )

    out = []
    for _ in range(n):
        text, spans = some("abcdefghij", 2, 7) + " ", []
        for _ in range(draw.randint(1, 2)):
            before, value, kind = entity()
            text += before
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + draw.choice(['" ', " ", ", ", ". ", "### "]) + some("abcdefghij", 2, 7) + " "
        out.append((text, spans))
    return out


@lru_cache(maxsize=1)
def trained_model(epochs: int = 5, rate: float = 0.3) -> SegmentModel:
    """The random field learned from the generated examples; always the same weights."""
    model = SegmentModel()
    rows = []
    for text, spans in examples():
        n_tokens, found = segments(text)
        place = {(start, end): (i, j) for i, j, start, end, _ in found}
        rows.append((n_tokens, found, {place[s, e]: KINDS.index(kind) for kind, s, e in spans if (s, e) in place}))
    for epoch in range(epochs):
        for row in rows:
            model.learn(*row, rate / (1 + epoch))
    return model


def learned_spans(text: str, fixed: list[Span], model: SegmentModel) -> list[Span]:
    """What the random field finds outside the fixed spans. It reads the stretches that hold
    candidates, with NEAR characters and the rest of a word on both sides."""
    used = bytearray(len(text)) if fixed else b""
    for _, start, end in fixed:
        used[start:end] = b"\1" * (end - start)
    regions: list[list[int]] = []
    for mark in _MARK_OR_ASSIGNMENT.finditer(text):
        at = mark.start()
        if fixed and used[at] or mark[0] in ":=" and not assigns_secret(text, at):
            continue
        last = min(len(text), at + NEAR) if mark[0] in ":=" else at
        if regions and at - regions[-1][1] <= 2 * NEAR:
            regions[-1][1] = max(regions[-1][1], last)
        else:
            regions.append([at, last])
    out = []
    for first, last in regions:
        start, end = max(0, first - NEAR), min(len(text), last + NEAR)
        while start and text[start - 1].isalnum():
            start -= 1
        while end < len(text) and text[end].isalnum():
            end += 1
        near = [(k, max(a, start) - start, min(b, end) - start) for k, a, b in fixed if a < end and b > start]
        out += [(k, a + start, b + start) for k, a, b in model.entities(text[start:end], near)]
    return out


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, spans) for every row: spans is an array of (kind, start, end, fixed), by kind
    in the order of KINDS, then start. Places are code points, the end exclusive; `fixed` tells
    spans of the fixed patterns from learned ones, which never overlap them. Null texts count as
    empty, and repeated rows get equal spans. Of a very long text only the stretches with
    candidates are scored, one after the other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained_model())  # a fixed number of weights

    def read(columns: dict) -> dict:
        rows = []
        for raw in columns["text"]:
            text = raw.decode()
            fixed = pattern_spans(text)
            found = [(KINDS.index(k), a, b, True) for k, a, b in fixed]
            found += [(KINDS.index(k), a, b, False) for k, a, b in learned_spans(text, fixed, shared.value)]
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "fixed": f} for k, a, b, f in sorted(found)])
        return {"id": columns["id"], "spans": rows}

    rows = docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).alias("text"))
    schema = "id long, spans array<struct<kind: string, start: int, end: int, fixed: boolean>>"
    return map_columns(rows, read, schema).withColumnRenamed("id", id_column)
