"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Patterns find the well-formed ones.  A skip-chain conditional random field then
finds more: numbers that run into each other, or that are repeated later in
another notation.  Its nodes are the tokens of a text that hold a digit or '@'.
Tokens beside each other are linked, as in a linear chain, and so are distant
tokens that repeat or resemble each other.  Messages passed along all links
until they settle make the labels of one document consistent.

The field learns its weights from the patterns' own findings in the whole
corpus, by pseudo-likelihood: how well each token's label follows from its form
and its neighbours' labels, and from its neighbours alone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KINDS = ("email", "ip", "card", "phone")
# Labels of a token: 0 for none, then the first and a further token of each kind.
_LABELS = 1 + 2 * len(KINDS)
_KIND = np.array([0] + [k for k in range(1, len(KINDS) + 1) for _ in range(2)])
_FURTHER = np.array([label > 0 and label % 2 == 0 for label in range(_LABELS)])

# A token is reported if its kind is at least this likely.
MIN_BELIEF = 0.6
# Different (form, neighbours, label) cases that the field is fitted on, the most frequent first.
MAX_CASES = 20_000
_TURNS, _SETTLED, _FORBIDDEN = 40, 1e-4, -1e6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_TOKEN_CHARS = _LOCAL | frozenset("@()")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive: a long run of digits is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9@][A-Za-z0-9._%+()@-]*+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the well-formed data in a text; kinds count from 1 in order of KINDS."""
    spans, past, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            past = domain.end()
            spans.append((start, 1, past))
        at = text.find("@", max(past, at + 1))
    spans += [(m.start(), 2, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    spans += [(m.start(), 3, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    spans += [(m.start(), 4, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


def token_form(token: str) -> str:
    """What a token looks like: runs of digits by their length, and the checks it passes."""
    if "@" in token:
        return "@." if "." in token[token.index("@") :] else "@"
    if re.search("[A-Za-z_%]", token):
        return "letters"
    sizes = re.sub("[0-9]+", lambda m: f"{len(m[0])}," if len(m[0]) < 8 else "card," if _is_card(m[0]) else "long,", token)
    if token.count(".") == 3 and re.fullmatch(r"[0-9]+(\.[0-9]+){3}", token):
        return "ip" if _is_ip(token) else "dotted"
    return sizes if len(sizes) <= 16 else "many"


def _resemblance(token: str) -> str:
    """Equal for tokens that may name the same thing: the last seven digits of a
    number, the part of an address before '@', or the token in lower case."""
    digits = _NOT_DIGIT.sub("", token)
    if "@" not in token and len(digits) >= 7 and not re.search("[A-Za-z]", token):
        return digits[-7:]
    return token.split("@")[0].lower()


@dataclass
class Graph:
    """The tokens of one or more texts and their links.

    ``links`` are (earlier token, later token, type): 0 beside each other, 1 the
    same token again, 2 a similar one.  ``labels`` holds what the patterns found,
    or -1.
    """

    spans: list[tuple[int, int]] = field(default_factory=list)
    forms: list[str] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)
    links: list[tuple[int, int, int]] = field(default_factory=list)

    def add(self, text: str, found: list[tuple[int, int, int]]) -> None:
        """Add the tokens of a text; ``found`` are its pattern spans."""
        same: dict[str, int] = {}
        similar: dict[str, int] = {}
        past, k, begun = 0, 0, -1
        for match in _TOKEN.finditer(text):
            start, end = match.span()
            while start > past and text[start - 1] in _TOKEN_CHARS:
                start -= 1
            while text[start] in ".%-_)":
                start += 1
            while text[end - 1] in ".%+-_(@" and end > start + 1:
                end -= 1
            node, token = len(self.spans), text[start:end]
            if past and start == past + 1 and text[past] == " ":
                self.links.append((node - 1, node, 0))
            past = end
            while k < len(found) and found[k][2] <= start:
                k += 1
            label = -1
            if k < len(found) and found[k][0] < end:
                label = 2 * found[k][1] - (begun != k)
                begun = k
            key = _resemblance(token)
            if token in same:
                self.links.append((same[token], node, 1))
            elif key in similar:
                self.links.append((similar[key], node, 2))
            same[token] = similar[key] = node
            self.spans.append((start, end))
            self.forms.append(token_form(token))
            self.labels.append(label)


def _cases(graph: Graph) -> Iterator[tuple]:
    """For each token: form, labels of the tokens before and after it (-1: none
    there), kinds of the linked distant tokens, and its own label."""
    labels = [max(0, label) for label in graph.labels]
    before, after = [-1] * len(labels), [-1] * len(labels)
    distant: list[list[int]] = [[] for _ in labels]
    for a, b, link in graph.links:
        if link == 0:
            before[b], after[a] = labels[a], labels[b]
        else:
            for one, other in ((a, b), (b, a)):
                distant[one].append((link - 1) * (len(KINDS) + 1) + int(_KIND[labels[other]]))
    for i, label in enumerate(labels):
        yield graph.forms[i], before[i], after[i], ",".join(map(str, sorted(distant[i]))), label


class SkipChainField:
    """Weights of the field, as logarithms.

    ``forms`` gives a weight per kind for each token form, ``chain`` one for each
    pair of neighbouring labels (its last row: no neighbour before), and
    ``agree`` one per kind for repeated and for similar tokens of that kind.
    """

    def __init__(self, forms: dict[str, np.ndarray], chain: np.ndarray, agree: np.ndarray):
        self.forms, self.chain, self.agree = forms, chain, agree
        same_kind = _KIND[:, None] == _KIND
        self.links = np.stack([chain[:_LABELS], *[np.where(same_kind, a[_KIND][:, None], 0) for a in agree]])

    @classmethod
    def fit(cls, cases: list[tuple], steps: int = 300, penalty: float = 1e-4) -> SkipChainField:
        """Fit to (form, before, after, distant kinds, label, count) cases by
        gradient steps on the pseudo-likelihood, each case with and without its form.
        Where the cases do not tell, a similar token says half as much as the same one."""
        names, kinds, n = sorted({case[0] for case in cases}), len(KINDS) + 1, len(cases)
        number = {name: i for i, name in enumerate(names)}
        form = np.array([number[c[0]] for c in cases] + [len(names)] * n, int)
        before, after, label = (np.array([c[k] for c in cases] * 2, int) for k in (1, 2, 4))
        is_before = np.eye(_LABELS + 1)[before]  # -1 is the last row
        is_after = np.eye(_LABELS)[after] * (after >= 0)[:, None]
        distant = np.zeros((2 * n, 2, kinds))
        for i, case in enumerate(cases):
            for k in filter(None, case[3].split(",")):
                distant[[i, i + n], int(k) // kinds, int(k) % kinds] += 1
        # Many equal cases say little more than a few.
        weight = np.sqrt(np.array([c[5] for c in cases] * 2, float))[:, None]
        weight /= max(1.0, weight.sum())
        truth, of_kind = np.eye(_LABELS)[label], np.eye(kinds)[_KIND]
        never = _FORBIDDEN * np.outer(before < 0, _FURTHER)
        weights = [np.zeros((len(names) + 1, kinds)), np.zeros((_LABELS + 1, _LABELS)), np.zeros((2, kinds))]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            forms, chain, agree = weights
            by_kind = forms[form] + np.einsum("irk,rk->ik", distant, agree)
            p = _shares(by_kind[:, _KIND] + is_before @ chain + is_after @ chain[:_LABELS].T + never)
            error = (truth - p) * weight
            slopes = [np.zeros_like(forms), is_before.T @ error, np.einsum("ik,irk->rk", error @ of_kind, distant)]
            np.add.at(slopes[0], form, error @ of_kind)
            slopes[1][:_LABELS] += error.T @ is_after
            slopes[0][-1] = 0  # a hidden form says nothing
            for w, mean, square, slope in zip(weights, means, squares, slopes):
                slope -= penalty * (w - (np.stack([np.zeros(kinds), w[0] / 2]) if w is agree else 0))
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                w += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls({name: weights[0][i] for name, i in number.items()}, weights[1], weights[2])

    def beliefs(self, graph: Graph) -> np.ndarray:
        """The likelihood of each label for each token, by messages along all links.

        Labels that the patterns gave are certain.  Messages are damped, and end
        when they have settled or after a fixed number of turns.
        """
        n, labels = len(graph.spans), np.array(graph.labels, int)
        unknown_form = np.zeros(len(KINDS) + 1)
        own = np.array([self.forms.get(f, unknown_form) for f in graph.forms]).reshape(n, -1)[:, _KIND]
        a, b, link = np.array(graph.links, int).reshape(-1, 3).T
        first = np.ones(n, bool)
        first[b[link == 0]] = False
        own[first] += self.chain[-1] + _FORBIDDEN * _FURTHER
        own[labels >= 0] = _FORBIDDEN
        own[labels >= 0, labels[labels >= 0]] = 0
        sources, targets = np.concatenate([a, b]), np.concatenate([b, a])
        back = np.roll(np.arange(2 * len(a)), len(a))
        messages = np.zeros((2 * len(a), _LABELS))
        for _ in range(_TURNS):
            total = own.copy()
            np.add.at(total, targets, messages)
            if not len(a):
                break
            sent = total[sources] - messages[back]
            new = np.concatenate([_passed(sent[: len(a)], self.links, link), _passed(sent[len(a) :], self.links.transpose(0, 2, 1), link)])
            change = np.abs(new - messages).max()
            messages = (messages + new) / 2
            if change < _SETTLED:
                break
        return _shares(total)


def _shares(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def _passed(sent: np.ndarray, links: np.ndarray, link: np.ndarray) -> np.ndarray:
    """Messages after their links: for each label of the receiver, the sum over the sender's."""
    sent = np.exp(sent - sent.max(axis=1, keepdims=True))
    out = np.empty_like(sent)
    for kind, weights in enumerate(links):
        out[link == kind] = sent[link == kind] @ np.exp(weights)
    out = np.log(np.maximum(out, 1e-300))
    return out - out.max(axis=1, keepdims=True)


def further_spans(graph: Graph, beliefs: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the tokens that the field, but no pattern, holds for personal data."""
    kinds = np.stack([beliefs[:, _KIND == k].sum(axis=1) for k in range(len(KINDS) + 1)], axis=1)
    best = kinds.argmax(axis=1)
    beside = {b for _, b, link in graph.links if link == 0}
    spans: list[tuple[int, int, int]] = []
    last = -2
    for i in np.flatnonzero((np.array(graph.labels) < 0) & (best > 0) & (kinds.max(axis=1) >= MIN_BELIEF)).tolist():
        (start, end), kind = graph.spans[i], int(best[i])
        goes_on = i in beside and last == i - 1 and spans[-1][1] == kind and beliefs[i, 2 * kind] > beliefs[i, 2 * kind - 1]
        if goes_on:
            start = spans.pop()[0]
        spans.append((start, kind, end))
        last = i
    return spans


def learn_field(docs: DataFrame) -> SkipChainField:
    """Fit the field to the pattern findings in all texts of ``docs``.

    Tasks count equal cases; the MAX_CASES most frequent ones are fitted.  Texts
    without any token, or an empty table, give a field that finds nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                graph = Graph()
                if text := text.as_py():
                    graph.add(text, pattern_spans(text))
                seen.update(_cases(graph))
            columns = [pa.array([case[k] for case in seen], t) for k, t in enumerate([pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int32()])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(seen.values(), pa.int64())], [*_CASE, "n"])

    found = docs.select("text").mapInArrow(count, "form string, before int, after int, distant string, label int, n long")
    cases = found.groupBy(*_CASE).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), *_CASE).limit(MAX_CASES)
    return SkipChainField.fit([tuple(row) for row in cases.collect()])


_CASE = ["form", "before", "after", "distant", "label"]


def find_spans(text: str | None, model: SkipChainField) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The pattern spans of a text and those that the field adds; a null text has none."""
    if not text:
        return [], []
    found, graph = pattern_spans(text), Graph()
    graph.add(text, found)
    return found, further_spans(graph, model.beliefs(graph)) if -1 in graph.labels else []


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind - 1]}:{start}:{end}" for start, kind, end in sorted(spans))


def span_lists(docs: DataFrame, model: SkipChainField) -> DataFrame:
    """doc_id, counts of the pattern findings, a digest of their list, and the list of all spans.

    Lists read kind:start:end, in code points with the end excluded, sorted by
    start.  Every row of ``docs`` (doc_id, text) gives one row, repeated ones
    too; null and empty texts have no spans; an empty table gives no rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base, more = find_spans(text.as_py(), model)
                counts = Counter(kind for _, kind, _ in base)
                rows.append((*[counts[k + 1] for k in range(len(KINDS))], hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(base + more)))
            types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *_SPAN_COLUMNS])

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(", ".join(f"{c} {'string' if c[:2] != 'n_' else 'long'}" for c in _SPAN_COLUMNS)).fields])
    return docs.select("doc_id", "text").mapInArrow(find, schema)


_SPAN_COLUMNS = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]


def mask_personal_data(docs: DataFrame, model: SkipChainField) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; other
    columns and texts without spans stay as they are."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch["text"].to_pylist():
                parts, past = [], 0
                base, more = find_spans(text, model)
                for start, kind, end in sorted(base + more):
                    if start >= past:
                        parts += [text[past:start], f"[{KINDS[kind - 1]}]"]
                    past = max(past, end)
                texts.append("".join([*parts, text[past:]]) if parts else text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, by a field learned from all documents."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    return span_lists(docs, learn_field(docs))
