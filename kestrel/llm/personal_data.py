"""Finding e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find what is well formed.  A character-level bidirectional LSTM with
CRF transitions then adds what they miss, such as card numbers with a mistyped
digit or phone numbers without a plus sign.  It is trained in numpy on spans
that ``labelled_texts`` writes into made-up sentences.

All four kinds contain a digit or an ``@``, so the model reads the text around
those characters, in overlapping windows.  Each character takes its label from
the window in which it lies closest to the middle, and labels are joined into
spans over the whole text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from kestrel.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def well_formed(text: str) -> list[Span]:
    """Spans that match a kind's pattern and checks, kind by kind in order."""
    ips = [("ip", *m.span()) for m in _IP.finditer(text)
           if all(int(part[-4:]) <= 255 and not part[:-3].strip("0") for part in m[0].split("."))]
    cards = [("card", *m.span()) for m in _CARD.finditer(text)
             if 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits)]
    phones = [("phone", *m.span()) for m in _PHONE.finditer(text)
              if 8 <= len(_DIGITS.findall(m[0])) <= 15]
    return [*_emails(text), *ips, *cards, *phones]


# The model -----------------------------------------------------------------

WINDOW, STRIDE = 64, 32
#: Characters read on either side of a digit or an @.
CONTEXT = 24
#: Characters with a class of their own; the others share one by their nature.
_MARKS = "@.-_%+():,/=\"'#*$&!?|; \n"
_PAD, _DIGIT, _LOWER, _UPPER, _LETTER, _OTHER = range(6)
HIDDEN = 16


def classes(text: str) -> np.ndarray:
    """The class of each character."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    table = np.full(129, _OTHER, np.uint8)
    table[48:58], table[65:91], table[97:123], table[128] = _DIGIT, _UPPER, _LOWER, _LETTER
    for i, mark in enumerate(_MARKS):
        table[ord(mark)] = 6 + i
    return table[np.minimum(points, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Tagger:
    """Weights of the network; both directions are computed side by side."""

    inputs: np.ndarray       # (2, classes, 4 * HIDDEN)
    recurrent: np.ndarray    # (2, HIDDEN, 4 * HIDDEN)
    output: np.ndarray       # (2 * HIDDEN, labels)
    bias: np.ndarray         # (labels,)
    moves: np.ndarray        # (labels, labels): CRF scores of one label after another

    @classmethod
    def fresh(cls, seed: int) -> Tagger:
        random, labels = np.random.default_rng(seed), len(KINDS) + 1
        def draw(*shape):
            return random.normal(0, 0.25, shape).astype(np.float32)
        return cls(draw(2, 6 + len(_MARKS), 4 * HIDDEN), draw(2, HIDDEN, 4 * HIDDEN),
                   draw(2 * HIDDEN, labels), np.zeros(labels, np.float32),
                   np.zeros((labels, labels), np.float32))

    def _run(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (windows, places, 2 * HIDDEN) and each step's values."""
        n, length = windows.shape
        both = np.stack([windows, windows[:, ::-1]])
        state = cell = np.zeros((2, n, HIDDEN), np.float32)
        steps, states = [], np.empty((length, 2, n, HIDDEN), np.float32)
        for t in range(length):
            raw = state @ self.recurrent
            for d in (0, 1):
                raw[d] += self.inputs[d][both[d, :, t]]
            gates, new = _sigmoid(raw[..., :3 * HIDDEN]), np.tanh(raw[..., 3 * HIDDEN:])
            let_in, keep, out = np.split(gates, 3, axis=-1)
            before, cell = cell, keep * cell + let_in * new
            shown = np.tanh(cell)
            steps.append((state, before, let_in, keep, out, new, shown))
            state = states[t] = out * shown
        forward, backward = states[:, 0], states[::-1, 1]
        return np.concatenate([forward, backward], axis=-1).transpose(1, 0, 2), steps

    def label(self, windows: np.ndarray) -> np.ndarray:
        """The best sequence of labels for each window (Viterbi)."""
        scores = self._run(windows)[0] @ self.output + self.bias
        best, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.moves
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[:, t]
        labels = [best.argmax(axis=1)]
        for step in reversed(back):
            labels.append(step[np.arange(len(step)), labels[-1]])
        return np.stack(labels[::-1], axis=1)

    def slopes(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the CRF's negative log likelihood, weight by weight."""
        hidden, steps = self._run(windows)
        scores = (hidden @ self.output + self.bias).astype(np.float64)
        n, length, k = scores.shape

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = total(ahead[:, t - 1, :, None] + self.moves, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = total(self.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        whole = total(ahead[:, -1], 1)[:, None, None]
        error = np.exp(ahead + behind - whole)
        pairs = np.exp(ahead[:, :-1, :, None] + self.moves
                       + (scores + behind)[:, 1:, None] - whole[..., None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (labels[:, :-1], labels[:, 1:]), 1)
        error[np.arange(n)[:, None], np.arange(length), labels] -= 1
        error = (error / n).astype(np.float32)

        to_hidden = (error @ self.output.T).transpose(1, 0, 2)
        from_above = np.stack([to_hidden[..., :HIDDEN], to_hidden[::-1, :, HIDDEN:]], axis=1)
        both = np.stack([windows, windows[:, ::-1]])
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        d_state = d_cell = np.zeros((2, n, HIDDEN), np.float32)
        for t in range(length - 1, -1, -1):
            state, before, let_in, keep, out, new, shown = steps[t]
            d_state = d_state + from_above[t]
            d_cell = d_cell + d_state * out * (1 - shown ** 2)
            raw = np.concatenate([d_cell * new * let_in * (1 - let_in), d_cell * before * keep * (1 - keep),
                                  d_state * shown * out * (1 - out), d_cell * let_in * (1 - new ** 2)], axis=-1)
            recurrent += state.transpose(0, 2, 1) @ raw
            for d in (0, 1):
                np.add.at(inputs[d], both[d, :, t], raw[d])
            d_state, d_cell = raw @ self.recurrent.transpose(0, 2, 1), d_cell * keep
        flat = error.reshape(-1, k)
        return [inputs, recurrent, hidden.reshape(-1, 2 * HIDDEN).T @ flat, flat.sum(axis=0),
                (pairs / n).astype(np.float32)]


def labelled_texts(n: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Made-up sentences with the spans of personal data in them.

    Prices, dates, versions, years, hexadecimal keys and plain numbers stand
    between them as things to leave alone.
    """
    random = np.random.default_rng(seed)

    def digits(count: int) -> str:
        return "".join(map(str, random.integers(0, 10, count)))

    def word() -> str:
        made = "".join(random.choice(list("abcdefghiklmnoprstuvwé"), random.integers(1, 10)))
        return [made, made, made.capitalize(), made.upper()][random.integers(4)]

    def pick(*options: str) -> str:
        return options[random.integers(len(options))]

    def email() -> str:
        return f"{word()}{pick('', '.', '_')}{digits(random.integers(0, 3))}@{word()}{pick('', digits(1))}.{pick('com', 'org', 'example.com')}"

    def ip() -> str:
        return ".".join(str(random.integers(0, 256)) for _ in range(4))

    def card() -> str:
        return pick("", "", " ", "-").join(digits(4) for _ in range(4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return pick(f"+{digits(1)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"+{digits(2)} {a} {b} {c}", f"{a}-{b}-{c}")

    def harmless() -> str:
        return pick(digits(random.integers(1, 8)), f"{digits(1)}.{digits(1)}", f"{digits(1)}.{digits(2)}.{digits(1)}",
                    f"${digits(3)}.{digits(2)}", f"20{digits(2)}-0{digits(1)}-1{digits(1)}", f"{digits(2)}:{digits(2)}",
                    f'key = "{"".join(random.choice(list("0123456789abcdef"), 32))}"', f"{digits(3)},{digits(3)}")

    makers = dict(zip(KINDS, (email, ip, card, phone)))
    texts = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(random.integers(3, 9)):
            roll = random.random()
            if roll < 0.25:
                kind = KINDS[random.integers(len(KINDS))]
                piece = makers[kind]()
                spans.append((kind, len(text), len(text) + len(piece)))
            else:
                piece = harmless() if roll < 0.4 else word()
            text += piece + pick(" ", " ", " ", ", ", ". ", "!! ", "*** ", "\n")
        texts.append((text, spans))
    return texts


def train(texts: list[tuple[str, list[Span]]], epochs: int = 10, batch: int = 128,
          rate: float = 0.02, seed: int = 3) -> Tagger:
    """Fit a tagger to labelled spans with Adam."""
    windows, labels = [], []
    for text, spans in texts:
        tags = np.zeros(max(len(text), WINDOW), np.int64)
        for kind, start, end in spans:
            tags[start:end] = 1 + KINDS.index(kind)
        own = np.zeros(len(tags), np.uint8)
        own[:len(text)] = classes(text)
        for at in range(0, len(tags) - WINDOW + 1, STRIDE):
            windows.append(own[at:at + WINDOW])
            labels.append(tags[at:at + WINDOW])
    windows, labels = np.array(windows), np.array(labels)
    tagger, random = Tagger.fresh(seed), np.random.default_rng(seed)
    weights = [tagger.inputs, tagger.recurrent, tagger.output, tagger.bias, tagger.moves]
    mean, square, turn = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(len(windows)), -(-len(windows) // batch)):
            turn += 1
            step = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** turn) / (1 - 0.9 ** turn)
            for w, m, s, slope in zip(weights, mean, square, tagger.slopes(windows[rows], labels[rows])):
                slope = np.clip(slope, -1, 1)
                m += 0.1 * (slope - m)
                s += 0.001 * (slope ** 2 - s)
                w -= (step * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return tagger


def default_tagger() -> Tagger:
    return train(labelled_texts(1500, seed=1))


# Whole texts ---------------------------------------------------------------

_ANCHOR = re.compile(r"[0-9@]")
#: Digits that a span of each kind may have.
_DIGIT_COUNTS = {"ip": (4, 12), "card": (13, 19), "phone": (8, 15)}
_WINDOWS_AT_ONCE = 2048


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and @, at least a window long if the
    text is."""
    found: list[tuple[int, int]] = []
    for match in _ANCHOR.finditer(text):
        start, end = max(0, match.start() - CONTEXT), min(len(text), match.end() + CONTEXT)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def learned_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text."""
    places, windows = [], []
    for i, text in enumerate(texts):
        for start, end in _regions(text):
            own = classes(text[start:end])
            for at in range(0, max(1, len(own) - WINDOW + STRIDE), STRIDE):
                part = own[at:at + WINDOW]
                windows.append(np.pad(part, (0, WINDOW - len(part)), constant_values=_PAD))
                places.append((i, start, end, at))
    labels = [x for at in range(0, len(windows), _WINDOWS_AT_ONCE)
              for x in tagger.label(np.array(windows[at:at + _WINDOWS_AT_ONCE]))]
    found: list[list[Span]] = [[] for _ in texts]
    margin = (WINDOW - STRIDE) // 2
    region: list[np.ndarray] = []
    for n, (i, start, end, at) in enumerate(places):
        # Overlaps go to the window whose middle is nearer.
        last = n + 1 == len(places) or places[n + 1][:2] != (i, start)
        region.append(labels[n][margin if at else 0:WINDOW if last else WINDOW - margin])
        if last:
            tags = np.concatenate(region)[:end - start]
            region = []
            edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
            for a, b in zip(edges, edges[1:]):
                if tags[a]:
                    found[i].append((KINDS[tags[a] - 1], start + int(a), start + int(b)))
    return found


def _plausible(text: str, span: Span) -> Span | None:
    """A learned span without loose ends, if it can be of its kind."""
    kind, start, end = span
    piece = text[start:end]
    start += len(piece) - len(piece.lstrip(" \n.,;:!*\"'#$&%"))
    end -= len(piece) - len(piece.rstrip(" \n.,;:!*\"'#$&%"))
    piece = text[start:end]
    if kind == "email":
        return (kind, start, end) if "@" in piece[1:-1] else None
    low, high = _DIGIT_COUNTS[kind]
    clean = not re.search(r"[^\W\d_]", piece) and (kind != "ip" or piece.count(".") == 3)
    return (kind, start, end) if clean and low <= len(_DIGITS.findall(piece)) <= high else None


def all_spans(base: list[Span], learned: list[Span], text: str) -> list[Span]:
    """The well-formed spans and the learned ones that overlap none of them."""
    taken = sorted((s, e) for _, s, e in base)
    more = []
    for span in filter(None, (_plausible(text, s) for s in learned)):
        after = bisect_left(taken, (span[2], 0))
        if not after or max(e for _, e in taken[max(0, after - len(KINDS)):after]) <= span[1]:
            more.append(span)
    return sorted([*base, *more], key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, keep: list[str], tagger: Tagger | None = None,
                       text_col: str = "text") -> DataFrame:
    """The ``keep`` columns as a struct ``doc`` with ``base`` and ``spans``:
    arrays of ``(kind, start, end)`` in code points, end exclusive, ordered by
    kind and start.  ``base`` has the well-formed ones, ``spans`` all.  A null
    text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())
    span = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                                 StructField("end", LongType())]))

    def start():
        def rows(spans: list[Span]) -> list[dict]:
            return [{"kind": k, "start": a, "end": b} for k, a, b in spans]

        def work(texts: list[bytes | None]) -> list:
            base, spans = [], []
            for at in range(0, len(texts), 256):
                part = [(t or b"").decode() for t in texts[at:at + 256]]
                for text, learned in zip(part, learned_spans(part, shared.value)):
                    own = well_formed(text)
                    base.append(rows(own))
                    spans.append(rows(all_spans(own, learned, text)))
            return [base, spans]
        return work

    return map_texts(docs, text_col, keep, StructType(
        [StructField("base", span), StructField("spans", span)]), start)
