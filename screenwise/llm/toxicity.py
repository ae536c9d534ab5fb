"""Toxicity of documents by a bidirectional gated recurrent network with attention pooling.

Each word enters as three numbers: the evidence of the word itself and the mean and highest evidence
of its character four-grams, all log-odds of occurring in toxic documents.  The network reads
overlapping windows of words in both directions, pools them by attention and scores each window;
a document's score is that of its worst window.  Everything is trained with numpy on a bounded sample
of labelled documents.  Scoring covers whole texts in Arrow batches.

Defined results for odd input: texts without words score 0; without toxic or without clean labelled
documents every text scores 0; labels that are NULL are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .language import chunks, held_out
from .text import broadcast_if_small

LENGTH, STRIDE = 40, 30   # words in a window, and from one window to the next
HIDDEN = 8                # units in each direction
BUCKETS = 1 << 18         # hashed words, and hashed character four-grams
SAMPLE = 3_000            # toxic documents that the model is fitted on, at most about; twice as many clean ones
SAMPLE_CHARS = 50_000     # longer documents are left out of the sample, never of the scoring
CHUNK, WINDOWS = 1 << 21, 1 << 13   # characters and windows worked on at a time
GAPS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))   # ASCII punctuation to blanks
MIX = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Word numbers of all texts in a row, words per text, and the distinct words."""
    split = [t.lower().encode("utf-8", "replace").translate(GAPS).split() for t in texts]
    words = pa.array([w for s in split for w in s], pa.binary()).dictionary_encode()
    return words.indices.to_numpy(), np.array([len(s) for s in split]), words.dictionary.to_pylist()


def _hashed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word; buckets of all four-grams, and where those of each word start."""
    data = np.frombuffer(b"".join(b" " + w + b"   " for w in words) + b"   ", np.uint8).astype(np.uint64)
    lengths = np.array([len(w) + 4 for w in words])
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data) - 3) - np.repeat(starts, lengths)
    mixed = (data[:-3] + np.uint64(1)) * MIX[place % 64] * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1))
    whole = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), starts)
    grams = data[:-3] * MIX[0] + data[1:-2] * MIX[1] + data[2:-1] * MIX[2] + data[3:] * MIX[3]
    bucket = lambda h: ((h ^ (h >> np.uint64(31))) * MIX[4] >> np.uint64(40)).astype(np.int64) % BUCKETS
    return bucket(whole), bucket(grams), starts


def _inputs(words: list[bytes], tables: np.ndarray) -> np.ndarray:
    """The three inputs of each distinct word, and a last row of zeros for padding."""
    out = np.zeros((len(words) + 1, 3), np.float32)
    if words:
        whole, grams, starts = _hashed(words)
        lengths = np.diff(np.append(starts, len(grams)))
        evidence = tables[1][grams]
        out[:-1] = np.stack([tables[0][whole], np.add.reduceat(evidence, starts) / lengths,
                             np.maximum.reduceat(evidence, starts)], axis=1)
    return out


def _tables(words: list[bytes], ids: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log-odds of words and four-grams: in how many toxic and clean documents each occurs.

    ``ids`` and ``doc`` are the word and the document of every place in the texts.
    """
    whole, grams, starts = _hashed(words)
    lengths = np.diff(np.append(starts, len(grams)))
    pairs = np.unique(doc * len(words) + ids)
    d, w = pairs // len(words), pairs % len(words)
    share = np.clip(toxic[np.unique(doc)].mean(), 0.01, 0.99)
    counts = np.zeros((2, 2, BUCKETS))                        # words and four-grams; toxic and clean
    for some in np.array_split(np.arange(len(texts := np.unique(d))), 1 + len(texts) // 200):
        part = slice(*np.searchsorted(d, [texts[some[0]], texts[some[-1]] + 1])) if len(some) else slice(0)
        n = lengths[w[part]]
        places = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[w[part]], n)
        of_doc = np.unique(np.repeat(d[part], n) * BUCKETS + grams[places])
        for k, (owner, bucket) in enumerate(((d[part], whole[w[part]]), (of_doc // BUCKETS, of_doc % BUCKETS))):
            for j, side in enumerate((toxic, ~toxic)):
                counts[k, j] += np.bincount(bucket, side[owner], BUCKETS)
    return np.log((counts[:, 0] / share + 1) / (counts[:, 1] / (1 - share) + 1)).astype(np.float32)


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and end of document for every overlapping window."""
    n = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - LENGTH) // STRIDE)), 0)
    doc = np.repeat(np.arange(len(counts)), n)
    ends = np.cumsum(counts)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    return doc, (ends - counts)[doc] + place * STRIDE, ends[doc]


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _recur(gates: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states over time from input gates (time, window, 3 x hidden), and what training needs."""
    h, states, kept = np.zeros((gates.shape[1], HIDDEN), np.float32), [], []
    for g in gates:
        a = h @ u
        rz = _sigmoid(g[:, :2 * HIDDEN] + a[:, :2 * HIDDEN])
        r, z = rz[:, :HIDDEN], rz[:, HIDDEN:]
        n = np.tanh(g[:, 2 * HIDDEN:] + r * a[:, 2 * HIDDEN:])
        kept.append((h, a[:, 2 * HIDDEN:], r, z, n))
        h = n + z * (h - n)
        states.append(h)
    return np.stack(states), kept


def _recur_back(ds: np.ndarray, kept: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input gates and of the recurrent weights."""
    dgates, du, carry = [], np.zeros_like(u), 0
    for d, (h, an, r, z, n) in zip(ds[::-1], kept[::-1]):
        d = d + carry
        dn = d * (1 - z) * (1 - n * n)
        dr, dz = dn * an * r * (1 - r), d * (h - n) * z * (1 - z)
        da = np.concatenate([dr, dz, dn * r], axis=1)
        dgates.append(np.concatenate([dr, dz, dn], axis=1))
        du += h.T @ da
        carry = d * z + da @ u.T
    return np.stack(dgates[::-1]), du


def _forward(net: dict, x: np.ndarray, real: np.ndarray):
    """Logit of each window from word inputs (time, window, 3) and the mask of real words."""
    ahead, kept_a = _recur(x @ net["wa"] + net["ba"], net["ua"])
    back, kept_b = _recur((x @ net["wb"] + net["bb"])[::-1], net["ub"])
    states = np.concatenate([ahead, back[::-1]], axis=2)
    e = np.where(real, states @ net["attend"], -1e9)
    weight = np.exp(e - e.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (weight[..., None] * states).sum(axis=0)
    return pooled @ net["out"] + net["bias"], (x, states, weight, pooled, kept_a, kept_b)


def _gradients(net: dict, g: np.ndarray, kept) -> dict:
    """Gradients of all weights from those of the logits."""
    x, states, weight, pooled, kept_a, kept_b = kept
    dpool = g[:, None] * net["out"]
    dweight = (states * dpool).sum(axis=2)
    de = weight * (dweight - (weight * dweight).sum(axis=0))
    ds = weight[..., None] * dpool + de[..., None] * net["attend"]
    ga, dua = _recur_back(ds[..., :HIDDEN], kept_a, net["ua"])
    gb, dub = _recur_back(ds[::-1, :, HIDDEN:], kept_b, net["ub"])
    gb = gb[::-1]
    return {"wa": np.einsum("tbi,tbj->ij", x, ga), "ba": ga.sum(axis=(0, 1)), "ua": dua,
            "wb": np.einsum("tbi,tbj->ij", x, gb), "bb": gb.sum(axis=(0, 1)), "ub": dub,
            "attend": np.einsum("tb,tbi->i", de, states), "out": g @ pooled, "bias": g.sum(keepdims=True)}


def _window_logits(net: dict, inputs: np.ndarray, ids: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = [np.zeros(0, np.float32)]
    for k in range(0, len(first), WINDOWS):
        x, real = _take(inputs, ids, first[k:k + WINDOWS], end[k:k + WINDOWS])
        out.append(_forward(net, x, real)[0])
    return np.concatenate(out)


def _take(inputs, ids, first, end):
    at = first + np.arange(LENGTH)[:, None]
    real = at < end
    return inputs[np.where(real, ids[np.minimum(at, len(ids) - 1)], len(inputs) - 1)], real


def train(texts: list[str], toxic: np.ndarray, seed: int = 3) -> tuple[np.ndarray, dict] | None:
    """Evidence tables and network weights; None without both kinds of documents.

    The network sees each half of the sample through tables counted on the other half, so it does
    not learn to trust words that merely occur in one training document.  In every epoch a document
    is represented by its window with the highest score so far.
    """
    ids, counts, words = tokens(texts)
    toxic = np.asarray(toxic, bool)
    if not toxic[counts > 0].any() or toxic[counts > 0].all():
        return None
    rng = np.random.default_rng(seed)
    owner = np.repeat(np.arange(len(texts)), counts)
    half = rng.permutation(len(texts)) % 2
    doc, first, end = _windows(counts)
    views = [_inputs(words, _tables(words, ids[half[owner] != k], owner[half[owner] != k], toxic)) for k in (0, 1)]

    start = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = {"wa": start(3, 3 * HIDDEN), "ba": start(3 * HIDDEN) * 0, "ua": start(HIDDEN, 3 * HIDDEN),
           "wb": start(3, 3 * HIDDEN), "bb": start(3 * HIDDEN) * 0, "ub": start(HIDDEN, 3 * HIDDEN),
           "attend": start(2 * HIDDEN), "out": start(2 * HIDDEN), "bias": start(1) * 0}
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.items()}
    step, balance = 0, len(texts) / (2 * np.array([(~toxic).sum(), toxic.sum()]))
    for epoch in range(int(np.clip(50_000 / len(texts), 8, 60))):        # small samples need more rounds
        logit = np.zeros(len(doc), np.float32)
        for k in (0, 1):
            own = half[doc] == k
            if epoch:
                logit[own] = _window_logits(net, views[k], ids, first[own], end[own])
            else:
                logit[own] = np.maximum.reduceat(np.append(views[k][ids, 0], 0), np.stack(
                    [first[own], np.minimum(end[own], first[own] + LENGTH)], axis=1).ravel())[::2]
        order = np.lexsort((logit, doc))
        worst = rng.permutation(order[np.append(doc[order][1:] != doc[order][:-1], True)])
        for k in range(0, len(worst), 128):
            chosen = worst[k:k + 128]
            sides = [_take(views[v], ids, first[chosen[half[doc[chosen]] == v]], end[chosen[half[doc[chosen]] == v]]) for v in (0, 1)]
            label = np.concatenate([toxic[doc[chosen[half[doc[chosen]] == v]]] for v in (0, 1)])
            x, real = (np.concatenate(part, axis=1) for part in zip(*sides))
            out, kept = _forward(net, x, real)
            step += 1
            for name, g in _gradients(
                    net, ((_sigmoid(out) - label) * balance[label.astype(int)] / len(label)).astype(np.float32), kept).items():
                m = moment[name]
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.99 * m[1] + 0.01 * g * g
                net[name] = (net[name] - 0.02 * (m[0] / (1 - 0.9 ** step))
                             / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return _tables(words, ids, owner, toxic), net


def score_texts(texts: list[str], model: tuple[np.ndarray, dict] | None) -> np.ndarray:
    """Score of each text's worst window, 0 to 1."""
    scores = np.zeros(len(texts))
    for a, b in chunks(texts, CHUNK) if model else ():
        ids, counts, words = tokens(texts[a:b])
        doc, first, end = _windows(counts)
        if len(doc):
            np.maximum.at(scores, a + doc, _sigmoid(_window_logits(model[1], _inputs(words, model[0]), ids, first, end)))
    return scores


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE):
    """Train on about ``sample`` toxic and twice as many clean documents of ``labels`` (``key``, ``toxic``)."""
    labels = labels.filter("toxic is not null").select(F.col(key).alias("_key"), F.col("toxic").cast("int").alias("_toxic"))
    sizes = {r["_toxic"]: r["count"] for r in labels.groupBy("_toxic").count().collect()}
    draw = F.pmod(F.xxhash64("_key"), F.lit(1_000_000))
    chosen = labels.filter(((F.col("_toxic") == 1) & (draw < int(1e6 * min(1, sample / max(1, sizes.get(1, 0))))))
                           | ((F.col("_toxic") == 0) & (draw < int(1e6 * min(1, 2 * sample / max(1, sizes.get(0, 0)))))))
    rows = (docs.filter(F.length(text).between(1, SAMPLE_CHARS)).join(broadcast_if_small(chosen, 10 * sample), F.col(key) == F.col("_key"))
            .select(F.col(text).alias("t"), "_toxic").groupBy("t").agg(F.max("_toxic").alias("y")).collect())
    rows.sort(key=lambda r: r["t"])
    return train([r["t"] for r in rows], np.array([r["y"] == 1 for r in rows], bool))


def score_documents(docs: DataFrame, model, text: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from a half up) and drop the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted") and c != text]

    def score(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score_texts(texts, shared.value))], [*kept, "score"])

    scored = docs.select(*kept, text).mapInArrow(score, docs.select(*kept).schema.add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is never learnt from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out(F.col("doc_id"), 5, 0))
    model = fit_toxicity(docs, labels)
    return score_documents(docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "text"), model)
