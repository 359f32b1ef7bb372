"""Wide-and-deep models: a linear part and an interaction part under one loss.

The wide part adds one weight per feature value.  The deep part joins scaled numbers and a short
learnt vector per feature value, and passes them through hidden layers, so its features may interact.
The sum of both is a logit, or a standardised number for regression; each step of gradient descent
changes both parts by the same error.

Training is parallel over rows.  In every epoch each task goes once through its rows in small
batches, beginning with the current weights.  What the tasks learnt is then averaged, weight by weight,
over the tasks that used it; the sums are formed by Spark, so the driver receives no more than one
model per epoch.  The number of weights depends on the declared features alone, never on the rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.functions.hashing import h_seeded
from featurework.session import written

#: Rows for each training task at least, and the most tasks; a task reads any number of rows as a stream.
ROWS_PER_TASK, MOST_TASKS = 100_000, 512
#: Weights are summed in blocks of this many.
BLOCK = 1 << 13

_UPDATE = "block int, change binary, uses binary"


@dataclass(frozen=True)
class Layout:
    """Features of both parts and the settings of their training.

    ``ids`` maps each column of small integers to its number of values; others, and nulls, share one
    more.  Numbers must be finite or null; a null counts as the mean.
    """
    ids: dict[str, int]
    wide: Sequence[str]
    deep: Sequence[str]
    numbers: Sequence[str]
    loss: str = "logistic"
    width: int = 4
    hidden: Sequence[int] = (32, 16)
    rate: float = 0.05
    batch: int = 64
    penalty: float = 0.0
    seed: int = 0

    def sizes(self) -> dict[str, tuple[int, ...]]:
        """Shape of each set of weights; the values of a part's id columns are laid end to end."""
        shapes = {"constant": (1,), "wide": (sum(self.ids[c] + 1 for c in self.wide),),
                  "vectors": (sum(self.ids[c] + 1 for c in self.deep), self.width)}
        before = len(self.numbers) + self.width * len(self.deep)
        for k, size in enumerate((*self.hidden, 1)):
            shapes[f"layer{k}"] = (before, size)
            if k < len(self.hidden):
                shapes[f"shift{k}"] = (size,)
            before = size
        return shapes


class Network:
    """The weights of a model, with prediction and training on NumPy arrays."""

    def __init__(self, layout: Layout, weights: np.ndarray | None = None, squares: np.ndarray | None = None) -> None:
        self.layout, self.shapes = layout, layout.sizes()
        total = sum(int(np.prod(s)) for s in self.shapes.values())
        if weights is None:
            weights, draw = np.zeros(total), np.random.default_rng(layout.seed)
            for name, part in self.parts(weights).items():
                if name == "vectors":
                    part[:] = draw.normal(0, 0.05, part.shape)
                elif name.startswith("layer"):
                    part[:] = draw.normal(0, np.sqrt(2 / part.shape[0]), part.shape)
        self.weights = weights
        #: Sums of squared gradients; the steps of a weight shorten as its sum grows.
        self.squares = np.full(total, 0.1) if squares is None else squares
        self._w, self._s = self.parts(self.weights), self.parts(self.squares)
        names = list(layout.ids)
        self._columns = [[names.index(c) for c in part] for part in (layout.wide, layout.deep)]
        self._values = [np.array([layout.ids[c] for c in part], np.int64) for part in (layout.wide, layout.deep)]

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Views of a flat array by the name of each set of weights."""
        views, start = {}, 0
        for name, shape in self.shapes.items():
            size = int(np.prod(shape))
            views[name] = flat[start:start + size].reshape(shape)
            start += size
        return views

    def places(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the weights and the vectors of each row's values are."""
        found = []
        for columns, values in zip(self._columns, self._values):
            chosen = ids[:, columns]
            found.append(np.where((chosen >= 0) & (chosen < values), chosen, values) + np.cumsum(values + 1) - values - 1)
        return found[0], found[1]

    def forward(self, wide: np.ndarray, deep: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Both parts for each row, and the inputs of each layer."""
        w = self._w
        inputs = [np.concatenate([numbers, w["vectors"][deep].reshape(len(deep), -1)], axis=1)]
        for k in range(len(self.layout.hidden)):
            inputs.append(np.maximum(inputs[-1] @ w[f"layer{k}"] + w[f"shift{k}"], 0))
        return (w["constant"][0] + w["wide"][wide].sum(axis=1),
                (inputs[-1] @ w[f"layer{len(self.layout.hidden)}"])[:, 0], inputs)

    def step(self, wide: np.ndarray, deep: np.ndarray, numbers: np.ndarray, label: np.ndarray) -> None:
        """One step down the gradient of the loss of a batch, for both parts at once."""
        linear, interactions, inputs = self.forward(wide, deep, numbers)
        out = linear + interactions
        error = (out - label if self.layout.loss == "squared" else 1 / (1 + np.exp(-np.clip(out, -30, 30))) - label) / len(label)
        w, last = self._w, len(self.layout.hidden)
        changes: dict[str, np.ndarray] = {"constant": error.sum(keepdims=True), f"layer{last}": inputs[-1].T @ error[:, None]}
        back = error[:, None] @ w[f"layer{last}"].T
        for k in range(last - 1, -1, -1):
            back = back * (inputs[k + 1] > 0)
            changes[f"layer{k}"], changes[f"shift{k}"] = inputs[k].T @ back, back.sum(axis=0)
            back = back @ w[f"layer{k}"].T
        used, where = np.unique(wide, return_inverse=True)
        sparse = {"wide": (used, np.bincount(where.ravel(), np.repeat(error, wide.shape[1]), len(used)))}
        used, where = np.unique(deep, return_inverse=True)
        vectors = np.zeros((len(used), self.layout.width))
        np.add.at(vectors, where.ravel(), back[:, numbers.shape[1]:].reshape(-1, self.layout.width))
        sparse["vectors"] = (used, vectors)
        size = np.sqrt(sum((c ** 2).sum() for c in changes.values()) + sum((c ** 2).sum() for _, c in sparse.values()))
        shorten = min(1.0, 1 / size) if size else 1.0
        for name, (rows, change) in [*((n, (slice(None), c)) for n, c in changes.items()), *sparse.items()]:
            change = change * shorten + self.layout.penalty * w[name][rows] * (name != "constant")
            self._s[name][rows] += change ** 2
            w[name][rows] -= self.layout.rate * change / np.sqrt(self._s[name][rows])

    def uses(self, wide: np.ndarray, deep: np.ndarray) -> np.ndarray:
        """For each weight, the number of rows that it had a part in."""
        count = np.full(len(self.weights), float(len(wide)))
        parts = self.parts(count)
        parts["wide"][:] = np.bincount(wide.ravel(), minlength=len(parts["wide"]))
        parts["vectors"][:] = np.bincount(deep.ravel(), minlength=len(parts["vectors"]))[:, None]
        return count


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), width)


@dataclass(frozen=True)
class WideDeepModel:
    """A trained model with all that scoring needs: layout, scales of the numbers and weights."""
    layout: Layout
    means: list[float]
    scales: list[float]
    target: tuple[float, float]
    network: Network = field(repr=False)

    def inputs(self) -> tuple[Column, Column]:
        """The id columns and the scaled numbers of a row, as arrays; a missing number is the mean."""
        ids = F.array(*(F.coalesce(F.col(c).cast("int"), F.lit(-1)) for c in self.layout.ids))
        numbers = F.array(*(F.coalesce((F.nanvl(F.col(c).cast("double"), F.lit(None)) - m) / s, F.lit(0.0))
                            for c, m, s in zip(self.layout.numbers, self.means, self.scales)))
        return ids, numbers

    def parts(self) -> Column:
        """``wide`` and ``deep``, the shares of both parts in a row's logit or standardised number.

        They are rounded to ten decimals, so that rows with equal features have equal values.
        """
        layout, weights = self.layout, self.network.weights

        @F.arrow_udf("struct<wide:double,deep:double>")
        def score(ids: pa.Array, numbers: pa.Array) -> pa.Array:
            places = Network(layout, weights).places(_matrix(ids, len(layout.ids), np.int64))
            wide, deep, _ = Network(layout, weights).forward(*places, _matrix(numbers, len(layout.numbers), float))
            return pa.StructArray.from_arrays([pa.array(np.round(x, 10)) for x in (wide, deep)], names=["wide", "deep"])

        return score(*self.inputs())

    def prediction(self) -> Column:
        """The predicted number of a regression."""
        parts = F.transform(F.array(self.parts()), lambda p: p["wide"] + p["deep"])[0]
        return parts * self.target[1] + self.target[0]

    def explanation(self, baseline: dict[str, int], orders: int = 6) -> Column:
        """How each feature moves a row's prediction away from that of a baseline example.

        The baseline has the given ids and the mean of each number.  Returns ``prediction``,
        ``baseline`` and ``effects``, one for each id column and then each number: the mean change in
        prediction as features take the row's values one by one, over random orders and their reverses.
        """
        layout, weights, (shift, scale) = self.layout, self.network.weights, self.target
        count = len(layout.ids)
        start = np.array([baseline[c] for c in layout.ids], np.int64)
        draw = np.random.default_rng(layout.seed)
        drawn = [draw.permutation(count + len(layout.numbers)) for _ in range(-(-orders // 2))]
        walks = [w for order in drawn for w in (order, order[::-1])][:orders]

        @F.arrow_udf("struct<prediction:double,baseline:double,effects:array<double>>")
        def explain(ids: pa.Array, numbers: pa.Array) -> pa.Array:
            network = Network(layout, weights)

            def predict(ids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
                wide, deep, _ = network.forward(*network.places(ids), numbers)
                return np.round(wide + deep, 10) * scale + shift

            row_ids, row_numbers = _matrix(ids, count, np.int64), _matrix(numbers, len(layout.numbers), float)
            same = np.concatenate([row_ids == start, row_numbers == 0], axis=1)
            effects = np.zeros(same.shape)
            first = predict(start[None, :], np.zeros((1, len(layout.numbers))))[0]
            for walk in walks:
                now_ids, now_numbers = np.repeat(start[None, :], len(row_ids), axis=0), np.zeros_like(row_numbers)
                before = np.full(len(row_ids), first)
                for feature in walk:
                    if feature < count:
                        now_ids[:, feature] = row_ids[:, feature]
                    else:
                        now_numbers[:, feature - count] = row_numbers[:, feature - count]
                    after = np.where(same[:, feature], before, predict(now_ids, now_numbers))
                    effects[:, feature] += (after - before) / len(walks)
                    before = after
            lists = pa.ListArray.from_arrays(np.arange(len(effects) + 1, dtype=np.int32) * same.shape[1], effects.ravel())
            return pa.StructArray.from_arrays([pa.array(predict(row_ids, row_numbers)), pa.array(np.full(len(effects), first)), lists],
                                              names=["prediction", "baseline", "effects"])

        return explain(*self.inputs())

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the model as a table of one row to a new folder."""
        settings = json.dumps({**asdict(self.layout), "means": self.means, "scales": self.scales, "target": self.target})
        spark.createDataFrame([(settings, bytearray(self.network.weights.tobytes()), bytearray(self.network.squares.tobytes()))],
                              "settings string, weights binary, squares binary").coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> WideDeepModel:
    """A saved model; it scores the same and can be trained further."""
    row = spark.read.parquet(path).first()
    settings = json.loads(row["settings"])
    means, scales, target = (settings.pop(k) for k in ("means", "scales", "target"))
    layout = Layout(**settings)
    weights, squares = (np.frombuffer(bytes(row[c])).copy() for c in ("weights", "squares"))
    return WideDeepModel(layout, means, scales, tuple(target), Network(layout, weights, squares))


def _learn(network: Network, layout: Layout) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over a task's rows; yields the changes of the weights that were used."""
    before, squares = network.weights, network.squares

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, uses = Network(layout, before.copy(), squares.copy()), np.zeros(len(before))
        for batch in batches:
            wide, deep = mine.places(_matrix(batch["ids"], len(layout.ids), np.int64))
            numbers = _matrix(batch["numbers"], len(layout.numbers), float)
            label = batch["label"].to_numpy(zero_copy_only=False)
            for start in range(0, len(label), layout.batch):
                rows = slice(start, start + layout.batch)
                mine.step(wide[rows], deep[rows], numbers[rows], label[rows])
            uses += mine.uses(wide, deep)
        changes = np.stack([(mine.weights - before) * uses, (mine.squares - squares) * uses])
        for block in range(0, len(before), BLOCK):
            part = slice(block, block + BLOCK)
            if uses[part].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int32()), pa.array([changes[:, part].tobytes()]), pa.array([uses[part].tobytes()])],
                    names=["block", "change", "uses"])

    return run


def _sum_blocks(table: pa.Table) -> pa.Table:
    change, uses = (sum(np.frombuffer(x.as_buffer()) for x in table[c]) for c in ("change", "uses"))
    return pa.table({"block": table["block"].slice(0, 1), "change": [change.tobytes()], "uses": [uses.tobytes()]},
                    schema=pa.schema([("block", pa.int32()), ("change", pa.binary()), ("uses", pa.binary())]))


def untrained(rows: DataFrame, layout: Layout, label: str) -> WideDeepModel:
    """A model before its first epoch, with scales from ``rows``."""
    measured = [*layout.numbers, *([label] if layout.loss == "squared" else [])]
    finite = [F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in measured]
    found = rows.agg(*(f(c).alias(f"{f.__name__}{i}") for i, c in enumerate(finite) for f in (F.avg, F.stddev_pop))).first()
    scales = [(found[2 * i] or 0.0, found[2 * i + 1] or 1.0) for i in range(len(measured))]
    means, spreads = ([s[k] for s in scales[: len(layout.numbers)]] for k in (0, 1))
    return WideDeepModel(layout, means, spreads, scales[-1] if layout.loss == "squared" else (0.0, 1.0), Network(layout))


def train(rows: DataFrame, key: str, label: str, model: WideDeepModel, epochs: int,
          after_epoch: Callable[[int, WideDeepModel], None] | None = None) -> WideDeepModel:
    """The model after ``epochs`` more passes over ``rows``; the given model stays as it is.

    Rows without a label are left out.  Their order follows from the key, the seed and the epoch, so a
    repeated run gives the same model.  ``after_epoch`` is called with the epoch, from 1, and the model.
    """
    layout = model.layout
    ids, numbers = model.inputs()
    value = (F.col(label).cast("double") - model.target[0]) / model.target[1]
    ready = written(rows.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), ids.alias("ids"),
                                                                numbers.alias("numbers"), value.alias("label")), "training-rows")
    tasks = min(max(ready.count() // ROWS_PER_TASK, 1), MOST_TASKS)
    for epoch in range(1, epochs + 1):
        shuffled = (ready.withColumn("order", h_seeded(f"{layout.seed}:{epoch}", "key")).repartition(tasks, "order")
                    .sortWithinPartitions("order", "label"))
        sums = (shuffled.select("ids", "numbers", "label").mapInArrow(_learn(model.network, layout), _UPDATE)
                .groupBy("block").applyInArrow(_sum_blocks, _UPDATE).collect())
        weights, squares = model.network.weights.copy(), model.network.squares.copy()
        for row in sums:
            uses = np.frombuffer(bytes(row["uses"]))
            change = np.frombuffer(bytes(row["change"])).reshape(2, -1) / np.maximum(uses, 1)
            part = slice(row["block"], row["block"] + len(uses))
            weights[part] += change[0]
            squares[part] += change[1]
        model = replace(model, network=Network(layout, weights, squares))
        if after_epoch:
            after_epoch(epoch, model)
    return model
