"""Quality rules: a linear-chain conditional random field labels each line of
a document as content or boilerplate; the share of words in content lines
decides whether the document is kept.

Documents below the word minimum, or in which repeated three-word windows
cover more than half of the words, are rejected whatever the labels say.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrscope.llm.text import map_documents
from amrscope.session import fresh_path
from amrscope.sources.tables import written

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
# Lines whose labels are summed over at once, where documents are not longer.
LINES_AT_ONCE = 1 << 15

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
NOT_UPPER = bytes(sorted(set(range(256)) - set(range(65, 91))))
NOT_DIGIT = bytes(sorted(set(range(256)) - set(range(48, 58))))
N_FEATURES = 9


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row per line: constant, shares of symbols, capitals, digits and
    exclamation marks, repeated line, few words, long words, no end mark."""
    out = np.empty((len(lines), N_FEATURES))
    times = Counter(lines)
    for i, line in enumerate(lines):
        n_words = len(line.split())
        body = len(line.translate(None, SPACES))
        symbols = len(line) - len(line.translate(None, SYMBOLS))
        upper = len(line.translate(None, NOT_UPPER))
        digits = len(line.translate(None, NOT_DIGIT))
        out[i] = (1.0, min(1.0, 4 * symbols / body), upper / body, digits / body,
                  min(1.0, 8 * line.count(b"!") / body), times[line] > 1, n_words < 4,
                  body > 14 * n_words, not line.rstrip().endswith((b".", b"!", b"?", b":", b'"')))
    return out


def text_lines(text: bytes) -> list[bytes]:
    """Lines that hold a word."""
    return [line for line in text.split(b"\n") if line.strip()]


def _messages(emit: np.ndarray, trans: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward log sums and the log normaliser of each sequence."""
    n, length, _ = emit.shape
    fwd, bwd = np.zeros_like(emit), np.zeros_like(emit)
    fwd[:, 0] = emit[:, 0]
    for t in range(1, length):
        step = np.logaddexp.reduce(fwd[:, t - 1, :, None] + trans, axis=1) + emit[:, t]
        fwd[:, t] = np.where(mask[:, t, None], step, fwd[:, t - 1])
    for t in range(length - 2, -1, -1):
        step = np.logaddexp.reduce(trans + (emit[:, t + 1] + bwd[:, t + 1])[:, None, :], axis=2)
        bwd[:, t] = np.where(mask[:, t + 1, None], step, 0.0)
    return fwd, bwd, np.logaddexp.reduce(fwd[:, -1], axis=1)


def _likelihood(sequences: list[np.ndarray], y: np.ndarray, theta: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Log likelihood of labelled sequences and its gradient, in one vector.

    Each line takes its document's label ``y`` (1 content, 0 boilerplate);
    ``scale`` is the weight of a document of either label."""
    weights, trans = theta[:-4].reshape(-1, 2), theta[-4:].reshape(2, 2)
    sizes = np.array([len(seq) for seq in sequences])
    mask = np.arange(sizes.max()) < sizes[:, None]
    x = np.zeros((*mask.shape, N_FEATURES))
    x[mask] = np.concatenate(sequences)
    share = (scale[y] / sizes)[:, None, None]
    gold = np.eye(2)[y][:, None, :]
    emit = x @ weights
    fwd, bwd, total = _messages(emit, trans, mask)
    node = np.exp(fwd + bwd - total[:, None, None])
    edge = np.exp(fwd[:, :-1, :, None] + trans + (emit + bwd)[:, 1:, None, :] - total[:, None, None, None])
    reached = (emit * gold).sum((1, 2)) + (sizes - 1) * trans[y, y] - total
    by_feature = np.einsum("ntf,nts->fs", x, (gold - node) * mask[..., None] * share)
    by_change = ((gold[..., None] * gold[:, :, None, :] - edge) * (mask[:, 1:, None] * share)[..., None]).sum((0, 1))
    return np.concatenate([[reached @ share[:, 0, 0]], by_feature.ravel(), by_change.ravel()])


def maximise(function: Callable[[np.ndarray], np.ndarray], size: int, tolerance: float = 1e-4, most_steps: int = 200) -> np.ndarray:
    """Where a concave function is greatest (BFGS from zero). ``function`` gives
    its value and its gradient in one vector."""
    at, inverse = np.zeros(size), None
    value, slope = np.split(function(at), [1])
    for _ in range(most_steps):
        if np.abs(slope).max() < tolerance:
            break
        step = slope / np.abs(slope).sum() if inverse is None else inverse @ slope
        while True:
            new_value, new_slope = np.split(function(at + step), [1])
            if new_value >= value + 1e-4 * step @ slope or np.abs(step).max() < 1e-9:
                break
            step = step / 4
        bend = slope - new_slope
        at, value, slope = at + step, new_value, new_slope
        along = step @ bend
        if along <= 0:
            break
        inverse = np.eye(size) * along / (bend @ bend) if inverse is None else inverse
        turn = np.eye(size) - np.outer(step, bend) / along
        inverse = turn @ inverse @ turn.T + np.outer(step, step) / along
    return at


def viterbi(emit: np.ndarray, trans: np.ndarray) -> list[int]:
    """The likeliest state of each line; ties go to content."""
    (t00, t01), (t10, t11) = trans.tolist()
    rows = emit.tolist()
    junk, good = rows[0]
    back = []
    for e0, e1 in rows[1:]:
        from0, from1 = good + t10 >= junk + t00, good + t11 >= junk + t01
        back.append((from0, from1))
        junk, good = ((good + t10 if from0 else junk + t00) + e0, (good + t11 if from1 else junk + t01) + e1)
    state = int(good >= junk)
    path = [state]
    for choice in reversed(back):
        state = int(choice[state])
        path.append(state)
    return path[::-1]


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def fit_quality_field(docs: DataFrame, labels: DataFrame, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights (feature x state) and transition scores that maximise the
    penalised likelihood of all labelled documents, with all of their lines.

    Both labels weigh the same, however rare one of them is. Each step of the
    fit is one sum over the partitions of the labelled lines. Of several texts
    with one id, one counts."""
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))

    def features(ids, texts):
        return {"doc_id": ids, "lines": [line_features(text_lines(text)).astype(np.float32).tobytes() for text in texts]}

    # line features are many times smaller than texts, so these are not shuffled
    lines = map_documents(docs, features, "doc_id long, lines binary").where("length(lines) > 0")
    lines = written(lines.join(marked, "doc_id").groupBy("doc_id", "quality").agg(F.min("lines").alias("lines"))
                    .select("quality", "lines"), fresh_path(docs.sparkSession, "labelled-lines"))
    count = {r.quality: r.n for r in lines.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    scale = np.array([0.5 / count.get(q, 1) for q in (0, 1)])

    def likelihood(theta: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + len(theta))
            for batch in batches:
                y = batch.column(0).to_numpy()
                sequences = [np.frombuffer(v, np.float32).reshape(-1, N_FEATURES) for v in batch.column(1).to_pylist()]
                # documents of like length are padded to the longest of them
                order, start = np.argsort([len(seq) for seq in sequences], kind="stable")[::-1], 0
                while start < len(order):
                    chosen = order[start:start + max(1, LINES_AT_ONCE // len(sequences[order[start]]))]
                    total += _likelihood([sequences[i] for i in chosen], y[chosen], theta, scale)
                    start += len(chosen)
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "sums": [total.tolist()]})

        parts = sorted(lines.mapInArrow(partial, "part long, sums array<double>").collect())
        total = np.sum([p.sums for p in parts], axis=0)
        return total - penalty * np.concatenate([[theta @ theta / 2], theta])

    theta = maximise(likelihood, 2 * N_FEATURES + 4) if count else np.zeros(2 * N_FEATURES + 4)
    return theta[:-4].reshape(-1, 2), theta[-4:].reshape(2, 2)


def judge_quality(docs: DataFrame, field: tuple[np.ndarray, np.ndarray], carry: bool = False) -> DataFrame:
    """One row per document: counts, the fixed rules' verdict
    (``base_failed``), ``content_share`` (words in lines labelled content) and
    ``kept``. A null or empty text has zero counts and is rejected. With
    ``carry``, the whole row comes along in ``document``."""
    weights, trans = field

    def kernel(ids, texts):
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                 "content_share", "kept")
        rows = []
        for text in texts:
            words, lines = text.split(), text_lines(text)
            n = len(words)
            chars = len(text.translate(None, SPACES).decode())
            symbols = len(text) - len(text.translate(None, SYMBOLS))
            repeats = repeated_words(words)
            failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
            share = 0.0
            if lines:
                path = viterbi(line_features(lines) @ weights, trans)
                good = sum(len(line.split()) for line, state in zip(lines, path) if state)
                share = good / n
            rows.append((n, chars, symbols, len(lines) - len(set(lines)), repeats, failed, share,
                         not failed and share >= MIN_CONTENT_SHARE))
        return {"doc_id": ids, **dict(zip(names, map(list, zip(*rows))))}

    return map_documents(docs, kernel, "doc_id long, n_words long, word_chars long, n_symbols long, "
                         "n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean", carry)
