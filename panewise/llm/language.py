"""Language identification with a bidirectional gated recurrent network.

The network reads the bytes of a text in both directions, gives every
position a probability for each language and averages them over the text.
It is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 192  # bytes that a state runs over before it starts anew
LANES = 4096  # stretches of text that are read side by side
UNKNOWN = "und"


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign, in place: like tanh from -1 to 1, at the price of a division."""
    np.divide(x, np.abs(x) + 1, out=x)
    return x


@dataclass
class Direction:
    """Weights of one reading direction: gates z and r, then the candidate."""

    by_byte: np.ndarray   # 3h x 256
    by_state: np.ndarray  # 3h x h
    to_class: np.ndarray  # c x h

    @classmethod
    def random(cls, hidden: int, classes: int, rng: np.random.Generator) -> Direction:
        return cls(*(rng.normal(0, s, shape).astype(np.float32) for s, shape in (
            (0.5, (3 * hidden, 256)), (hidden ** -0.5, (3 * hidden, hidden)), (hidden ** -0.5, (classes, hidden)))))

    def step(self, state: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """(next state, z, r, candidate, its part from the state)."""
        h = len(state)
        gates = self.by_state @ state
        seen = self.by_byte.take(data, axis=1, mode="clip")
        zr = _squash(gates[:2 * h] + seen[:2 * h])
        zr *= 0.5
        zr += 0.5
        z, r, from_state = zr[:h], zr[h:], gates[2 * h:]
        candidate = _squash(r * from_state + seen[2 * h:])
        return candidate + z * (state - candidate), z, r, candidate, from_state

    def learn(self, data: np.ndarray, states: list, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights; error: d loss / d class scores by step."""
        h = self.by_state.shape[1]
        grads = [np.zeros_like(w) for w in (self.by_byte, self.by_state, self.to_class)]
        back = np.zeros_like(states[0][0])
        for t in range(len(data) - 1, -1, -1):
            before, (after, z, r, candidate, from_state) = states[t][0], states[t + 1]
            grads[2] += error[t] @ after.T
            back = back + self.to_class.T @ error[t]
            d_candidate = back * (1 - z) * (1 - np.abs(candidate)) ** 2
            d_z = back * (before - candidate) * 0.5 * (1 - np.abs(2 * z - 1)) ** 2
            d_r = d_candidate * from_state * 0.5 * (1 - np.abs(2 * r - 1)) ** 2
            to_state = np.concatenate([d_z, d_r, d_candidate * r])
            seen = np.concatenate([d_z, d_r, d_candidate])
            grads[1] += to_state @ before.T
            one_hot = np.zeros((before.shape[1], 256), dtype=np.float32)
            one_hot[np.arange(len(one_hot)), data[t]] = 1
            grads[0] += seen @ one_hot
            back = back * z + self.by_state.T @ to_state
        assert h == len(back)
        return grads


@dataclass
class LanguageModel:
    languages: list[str]
    ahead: Direction
    behind: Direction

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean over all byte positions of each text (rows; empty: zeros)."""
        sizes = np.array([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        parts = -(-sizes // STEPS)
        owner = np.repeat(np.arange(len(texts)), parts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        text_start = (np.cumsum(sizes) - sizes)[owner]
        start = text_start + nth * sizes[owner] // parts[owner]
        length = text_start + (nth + 1) * sizes[owner] // parts[owner] - start
        total = np.zeros((len(texts), len(self.languages)))
        longest = np.argsort(-length, kind="stable")
        for at in range(0, len(longest), LANES):
            lanes = longest[at:at + LANES]
            np.add.at(total, owner[lanes], self._positions(data, start[lanes], length[lanes]))
        return total / np.maximum(sizes, 1)[:, None]

    def _positions(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Sums of the positions' probabilities; lanes come longest first, so
        those still running are always the first ones."""
        steps, classes = length[0], len(self.languages)
        running = np.searchsorted(-length, -np.arange(1, steps + 1), side="right")
        scores = np.empty((steps, len(start), classes), dtype=np.float32)
        state = np.zeros((self.ahead.by_state.shape[1], len(start)), dtype=np.float32)
        for t, n in enumerate(running):
            state = self.ahead.step(state[:, :n], data[start[:n] + t])[0]
            scores[t, :n] = (self.ahead.to_class @ state).T
        state = np.zeros((self.behind.by_state.shape[1], len(start)), dtype=np.float32)
        lane = np.arange(len(start))
        for t, n in enumerate(running):
            place = length[:n] - 1 - t
            state = self.behind.step(state[:, :n], data[start[:n] + place])[0]
            scores[place, lane[:n]] += (self.behind.to_class @ state).T
        out = np.zeros((len(start), classes))
        for t, n in enumerate(running):
            s = np.exp(scores[t, :n].T - scores[t, :n].max(axis=1))
            out[:n] += (s / s.sum(axis=0)).T
        return out


def train(texts: list[bytes], labels: list[str], hidden: int = 8, rounds: int = 80, steps: int = 48,
          lanes: int = 384, rate: float = 0.02, seed: int = 11) -> LanguageModel:
    """Fit the network to labelled texts, ``lanes`` random stretches of
    ``steps`` bytes in each of ``rounds`` rounds (Adam, falling rate).  Shorter
    texts are repeated, with a space between, until they fill a stretch."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    model = LanguageModel(languages, *(Direction.random(hidden, len(languages), rng) for _ in range(2)))
    weights = [w for d in (model.ahead, model.behind) for w in (d.by_byte, d.by_state, d.to_class)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    filled = [t if len(t) >= steps else (t + b" ") * -(-steps // (len(t) + 1)) for t in texts]
    usable = [(np.frombuffer(t, dtype=np.uint8), languages.index(x)) for t, x in zip(filled, labels)]
    by_class = [g for c in range(len(languages)) if (g := [t for t, k in usable if k == c])]
    kinds = [c for c in range(len(languages)) if any(k == c for _, k in usable)]
    if not usable:
        return model
    for n in range(1, rounds + 1):
        pick = rng.integers(0, len(kinds), lanes)
        truth = np.array(kinds)[pick]
        data = np.empty((steps, lanes), dtype=np.uint8)
        for i, c in enumerate(pick):
            text = by_class[c][rng.integers(len(by_class[c]))]
            at = rng.integers(0, len(text) - steps + 1)
            data[:, i] = text[at:at + steps]
        runs = []
        for direction, seen in ((model.ahead, data), (model.behind, data[::-1])):
            states = [(np.zeros((hidden, lanes), dtype=np.float32),)]
            for row in seen:
                states.append(direction.step(states[-1][0], row))
            runs.append(states)
        scores = np.stack([model.ahead.to_class @ runs[0][t + 1][0] + model.behind.to_class @ runs[1][steps - t][0]
                           for t in range(steps)])
        error = np.exp(scores - scores.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[:, truth, np.arange(lanes)] -= 1
        error = (error / (steps * lanes)).astype(np.float32)
        grads = model.ahead.learn(data, runs[0], error) + model.behind.learn(data[::-1], runs[1], error[::-1])
        for w, g, m, s in zip(weights, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (1 - 0.9 * n / rounds) * (m / (1 - 0.9 ** n)) / (np.sqrt(s / (1 - 0.99 ** n)) + 1e-8)
    return model


def learn_languages(docs: DataFrame, sample_rows: int = 2000, excerpt: int = 600, **options) -> LanguageModel:
    """Train on about ``sample_rows`` labelled documents (text, lang), as many
    of each language as there are, and ``excerpt`` characters of each.

    These bounds hold for training alone.  Rows without text or language are
    left out; without any row the model knows no language.  Rows are chosen by
    a hash of their text, so the model does not depend on how the table is cut.
    """
    known = docs.filter("lang IS NOT NULL AND length(text) > 0").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = {k: min(1.0, 1.1 * sample_rows / len(counts) / n) for k, n in counts.items()}
    start = F.expr(f"cast(1 + pmod(xxhash64(text), greatest(length(text) - {excerpt}, 1)) AS int)")
    chance = F.pmod(F.xxhash64("text", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    of_language = F.create_map(*[F.lit(x) for pair in sorted(share.items()) for x in pair]) if share else None
    rows = (known.filter(chance < of_language[F.col("lang")]).select("lang", F.substring("text", start, F.lit(excerpt)).alias("text")).distinct()
            .orderBy(F.xxhash64("text"), "text", "lang").limit(2 * sample_rows).collect()) if counts else []
    return train([r["text"].encode() for r in rows], [r["lang"] for r in rows], **options)


def identify_languages(docs: DataFrame, model: LanguageModel, rows: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score: 0 to 1) of each document, by its whole text,
    and with ``rows`` its whole row as a struct.

    A text that is null or has no letter, or any text if the model knows no
    language, gives ``und`` with score 0.  Ids may repeat or be null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [t if ok else b"" for t, ok in zip(batch.column("text").to_pylist(), batch.column("letters").to_pylist())]
            names, scores, held, at = [], [], 0, 0
            for end, text in enumerate(texts, 1):
                held += len(text)
                if held < 1 << 20 and end < len(texts):
                    continue
                chances = model.probabilities(texts[at:end]) if held and model.languages else np.zeros((end - at, 1))
                best = chances.argmax(axis=1)
                scores += np.minimum(chances[np.arange(len(best)), best], 1.0).tolist()
                names += [model.languages[k] if chances[i, k] else UNKNOWN for i, k in enumerate(best)]
                held, at = 0, end
            others = {"row": batch.column("row")} if rows else {}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                              "score": pa.array(scores, pa.float64())} | others)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"),
                        *([F.struct(*docs.columns).alias("row")] if rows else []))
    schema = "doc_id long, lang_pred string, score double"
    if rows:
        schema += f", row {texts.schema['row'].dataType.simpleString()}"
    return texts.mapInArrow(identify, schema)
