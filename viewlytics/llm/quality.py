"""Document quality: a linear-chain CRF labels every line as content or boilerplate.

A document is kept when it passes two plain rules (enough words, not mostly
repeated phrases) and at least half of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))

#: Labelled documents that the line model is fitted on, at most.
TRAINING_DOCUMENTS = 2000
CHAIN_LINES = 64
MIN_WORDS = 50

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_words long, kept boolean"
)


@dataclass(frozen=True)
class LineModel:
    """CRF weights: content score per line feature, and a bonus for keeping the label of the previous line."""

    weights: tuple[float, ...]
    stay: float


#: Labels every line as content; taken where there are no labelled documents of both kinds.
ALL_CONTENT = LineModel((1.0,) + (0.0,) * 7, 0.0)


def line_features(line: bytes, words: list[bytes], seen: bool) -> tuple[float, ...]:
    """Bias, then symbols and exclamation marks per word, capitals, variety of words, shortness, repeat, sentence end."""
    n, size = len(words), len(line)
    return (
        1.0,
        min(1.0, (size - len(line.translate(None, SYMBOLS))) / n),
        min(1.0, line.count(b"!") / n),
        (size - len(line.translate(None, UPPER))) / size,
        len(set(words)) / n,
        1.0 / n,
        float(seen),
        float(words[-1][-1:] in b".?!:"),
    )


def text_lines(raw: bytes) -> tuple[list[tuple[float, ...]], list[int], int]:
    """Features and word counts of the lines that hold a word, and how many of them repeat an earlier line."""
    features, counts, seen, repeats = [], [], set(), 0
    for line in raw.split(b"\n"):
        words = line.split()
        if words:
            again = line in seen
            repeats += again
            seen.add(line)
            features.append(line_features(line, words, again))
            counts.append(len(words))
    return features, counts, repeats


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    x = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pairs = x[:-1] * len(ids) + x[1:]
    if len(ids) > 2_000_000:  # three factors would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    order = np.argsort(keys := pairs[:-1] * len(ids) + x[2:], kind="stable")
    same = np.diff(keys[order]) == 0
    often = np.zeros(len(keys), bool)
    often[order[1:][same]] = often[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(keys)] |= often
    return int(covered.sum())


def viterbi(scores: list[float], stay: float) -> list[bool]:
    """Best labels of a chain; a line's score is added for content and subtracted for boilerplate."""
    good = bad = 0.0
    back = []
    for s in scores:
        to_good, to_bad = good + stay >= bad - stay, bad + stay >= good - stay
        back.append((to_good, to_bad))
        good, bad = (good + stay if to_good else bad - stay) + s, (bad + stay if to_bad else good - stay) - s
    label, labels = good >= bad, []
    for to_good, to_bad in reversed(back):
        labels.append(label)
        label = to_good if label else not to_bad
    return labels[::-1]


def fit_lines(texts: list[str], good: list[bool], steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Maximise the chain likelihood by gradient steps; a line takes the label of its document.

    Chains run over several documents, so that the model also sees changes
    between content and boilerplate.
    """
    lines, labels = [], []
    for text, label in zip(texts, good, strict=True):
        found = text_lines(text.encode())[0]
        lines += found
        labels += [1.0 if label else -1.0] * len(found)
    if len(set(labels)) < 2:
        return ALL_CONTENT
    long = min(CHAIN_LINES, len(lines))
    chains = len(lines) // long
    x = np.array(lines[: chains * long]).reshape(chains, long, -1)
    y = np.array(labels[: chains * long]).reshape(chains, long)
    w, stay = np.zeros(x.shape[2]), 0.0
    moment, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        margin, same = chain_marginals(x @ w, stay)
        gradient = np.append(np.einsum("ct,ctf->f", y - margin, x), (y[:, 1:] * y[:, :-1] - same).sum()) / y.size
        gradient -= decay * np.append(w, stay)
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, stay = w + move[:-1], stay + move[-1]
    return LineModel(tuple(map(float, w)), float(stay))


def chain_marginals(scores: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Expected label (1 content, -1 boilerplate) of each line, and expected product of neighbours, by chain."""
    steps = scores.shape[1]
    node = np.stack([scores, -scores], axis=2)
    edge = np.array([[stay, -stay], [-stay, stay]])
    ahead, behind = np.zeros_like(node), np.zeros_like(node)
    ahead[:, 0] = node[:, 0]
    for t in range(1, steps):
        ahead[:, t] = node[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + edge, axis=1)
    for t in range(steps - 2, -1, -1):
        behind[:, t] = np.logaddexp.reduce(edge + (node + behind)[:, t + 1, None, :], axis=2)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
    single = np.exp(ahead + behind - total[..., None])
    pair = np.exp(ahead[:, :-1, :, None] + edge + (node + behind)[:, 1:, None, :] - total[..., None, None])
    return single[..., 0] - single[..., 1], pair[..., 0, 0] + pair[..., 1, 1] - pair[..., 0, 1] - pair[..., 1, 0]


def train_line_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad); null labels and texts are passed over.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    rows = (
        docs.select("doc_id", "text").where("text is not null")
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most).collect()
    )
    return fit_lines([r.text for r in rows], [r.quality == 1 for r in rows])


def judge_text(text: str | None, model: LineModel) -> tuple:
    """The columns of RESULT for one text; null counts as empty."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    features, counts, repeats = text_lines(raw)
    repeated = repeated_words(words)
    content = 0
    if features:
        labels = viterbi((np.array(features) @ np.array(model.weights)).tolist(), model.stay)
        content = sum(n for n, label in zip(counts, labels, strict=True) if label)
    failed = len(words) < MIN_WORDS or 100 * repeated > 50 * len(words)
    return (
        len(words),
        len(text) - len(raw) + len(raw.translate(None, WHITE)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        repeats,
        repeated,
        failed,
        content,
        not failed and 2 * content >= len(words),
    )


def quality(text: Column, model: LineModel) -> Column:
    """Struct with word, symbol and repeat counts of a text and whether to keep it.

    Null and empty texts have no words and are not kept.  Repeated rows get
    equal results; each row is judged on its own.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([judge_text(x, model) for x in batch], columns=names)

    return judge(text)
