"""Next-window forecaster: one recurrent LSTM layer with ReLU cells and a linear dense output.

The network reads the L scaled feature vectors before a window and predicts
that window's vector; a window's anomaly score is its mean squared forecast
error. Cells follow Hochreiter and Schmidhuber (1997) with sigmoid gates and
ReLU in place of tanh for both the candidate and the cell output; state
starts at zero for every sequence. Weights: Glorot-uniform input weights,
orthogonal recurrent weights, zero biases except a forget-gate bias of 1.
Training is minibatch Adam (Kingma and Ba, 2015) on the mean squared error.

Training on Spark (McMahan et al., 2017): the sequences are cut into
shards of bounded size by their position. Each round broadcasts the weights
and Adam moments; every shard runs one epoch of shuffled minibatches on an
executor (``applyInPandas``); the new parameters are averaged, weighted by
shard size, on the executors in fixed-size chunks, so only one averaged copy
of the model reaches the driver. With one shard this is plain minibatch Adam.
Several forecasters can train side by side as groups of the same jobs
(:func:`fit_many`). A non-finite loss stops training with an error, since ReLU
cells can diverge; clipping gradients by their norm and weight decay
(Loshchilov and Hutter, 2019) are off unless asked for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.session import shuffle_partitions

CHUNK = 1024


# --------------------------------------------------------------------------- the network in NumPy

@dataclass(frozen=True)
class Shape:
    n_in: int = 9
    hidden: int = 50
    n_out: int = 9

    @property
    def sizes(self):
        h, d, o = self.hidden, self.n_in, self.n_out
        return [("W", (d, 4 * h)), ("U", (h, 4 * h)), ("b", (4 * h,)), ("Wd", (h, o)), ("bd", (o,))]

    @property
    def n_params(self) -> int:
        return sum(int(np.prod(s)) for _, s in self.sizes)


def unpack(theta: np.ndarray, shape: Shape) -> dict:
    out, pos = {}, 0
    for name, s in shape.sizes:
        n = int(np.prod(s))
        out[name] = theta[pos:pos + n].reshape(s)
        pos += n
    return out


def init_params(shape: Shape, seed: int) -> np.ndarray:
    """Glorot-uniform input and output weights, orthogonal recurrent weights, forget bias 1."""
    rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, 7])
    h, d = shape.hidden, shape.n_in

    def glorot(fan_in, fan_out):
        lim = math.sqrt(6.0 / (fan_in + fan_out))
        return rng.uniform(-lim, lim, size=(fan_in, fan_out))

    W = glorot(d, 4 * h)
    q, r = np.linalg.qr(rng.normal(size=(4 * h, h)))
    U = (q * np.sign(np.diag(r))).T  # (h, 4h) with orthonormal rows
    b = np.zeros(4 * h)
    b[h:2 * h] = 1.0  # gate order: input, forget, candidate, output
    Wd = glorot(h, shape.n_out)
    bd = np.zeros(shape.n_out)
    return np.concatenate([W.ravel(), U.ravel(), b, Wd.ravel(), bd])


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def forward(theta: np.ndarray, X: np.ndarray, shape: Shape, keep: bool = False):
    """Predictions (n, n_out) for inputs X (n, L, n_in); with ``keep`` also the step caches."""
    p = unpack(theta, shape)
    n, L, _ = X.shape
    H = shape.hidden
    h = np.zeros((n, H))
    c = np.zeros((n, H))
    cache = []
    for t in range(L):
        z = X[:, t, :] @ p["W"] + h @ p["U"] + p["b"]
        i = _sigmoid(z[:, :H])
        f = _sigmoid(z[:, H:2 * H])
        zg = z[:, 2 * H:3 * H]
        g = np.maximum(zg, 0.0)
        o = _sigmoid(z[:, 3 * H:])
        c_new = f * c + i * g
        h_new = o * np.maximum(c_new, 0.0)
        if keep:
            cache.append((X[:, t, :], h, c, i, f, zg, g, o, c_new))
        h, c = h_new, c_new
    y = h @ p["Wd"] + p["bd"]
    return (y, h, cache) if keep else y


def loss_and_grad(theta: np.ndarray, X: np.ndarray, Y: np.ndarray, shape: Shape):
    """Mean squared error over all outputs and its gradient (backpropagation through time)."""
    p = unpack(theta, shape)
    n = X.shape[0]
    H = shape.hidden
    y, h_last, cache = forward(theta, X, shape, keep=True)
    diff = y - Y
    loss = float(np.mean(diff ** 2))
    dy = 2.0 * diff / diff.size
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["Wd"] = h_last.T @ dy
    g["bd"] = dy.sum(axis=0)
    dh = dy @ p["Wd"].T
    dc_next = np.zeros((n, H))
    for x_t, h_prev, c_prev, i, f, zg, gg, o, c_t in reversed(cache):
        relu_c = np.maximum(c_t, 0.0)
        do = dh * relu_c
        dc = dc_next + dh * o * (c_t > 0)
        di = dc * gg
        dg = dc * i
        df = dc * c_prev
        dc_next = dc * f
        dz = np.concatenate([di * i * (1 - i), df * f * (1 - f), dg * (zg > 0), do * o * (1 - o)], axis=1)
        g["W"] += x_t.T @ dz
        g["U"] += h_prev.T @ dz
        g["b"] += dz.sum(axis=0)
        dh = dz @ p["U"].T
    grad = np.concatenate([g[name].ravel() for name, _ in shape.sizes])
    return loss, grad


@dataclass
class Adam:
    lr: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7
    clip_norm: float | None = None
    weight_decay: float = 0.0

    def decay(self, theta, shape: Shape):
        """Shrink the weights, but not the biases, by the decay of one step."""
        kept = [np.full(int(np.prod(size)), 1.0 if name in ("b", "bd") else 1.0 - self.lr * self.weight_decay) for name, size in shape.sizes]
        return theta * np.concatenate(kept)

    def step(self, theta, grad, m, v, t):
        norm = float(np.linalg.norm(grad))
        if self.clip_norm is not None and norm > self.clip_norm:
            grad = grad * (self.clip_norm / norm)
        t = t + 1
        m = self.beta1 * m + (1 - self.beta1) * grad
        v = self.beta2 * v + (1 - self.beta2) * grad * grad
        m_hat = m / (1 - self.beta1 ** t)
        v_hat = v / (1 - self.beta2 ** t)
        return theta - self.lr * m_hat / (np.sqrt(v_hat) + self.eps), m, v, t


def train_epoch(theta, m, v, t, X, Y, shape: Shape, opt: Adam, batch: int, rng) -> tuple:
    """One pass of shuffled minibatches; returns the new state and the mean batch loss."""
    order = rng.permutation(len(X))
    losses = []
    for s in range(0, len(X), batch):
        sel = order[s:s + batch]
        loss, grad = loss_and_grad(theta, X[sel], Y[sel], shape)
        if not np.isfinite(loss):
            raise FloatingPointError("forecaster loss is not finite; lower the learning rate")
        if opt.weight_decay:
            theta = opt.decay(theta, shape)
        theta, m, v, t = opt.step(theta, grad, m, v, t)
        losses.append(loss * len(sel))
    return theta, m, v, t, float(np.sum(losses))


# --------------------------------------------------------------------------- Spark plumbing

def _stack_x(col, n_in: int) -> np.ndarray:
    """(n, L, n_in) from a column of flattened sequences (array<double> of L * n_in)."""
    flat = np.stack(list(col)).astype("float64")
    return flat.reshape(len(flat), -1, n_in)


def _stack_y(col) -> np.ndarray:
    return np.stack(list(col)).astype("float64")


_STATE_SCHEMA = T.StructType([
    T.StructField("net", T.IntegerType()),
    T.StructField("shard", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("loss_sum", T.DoubleType()),
    T.StructField("vals", T.ArrayType(T.DoubleType())),
])


@dataclass
class Training:
    """How to train one forecaster."""

    epochs: int = 10
    hidden: int = 50
    seed: int = 42
    batch: int = 32
    opt: Adam = field(default_factory=Adam)


@dataclass
class _State:
    """Weights, Adam moments and number of steps of a forecaster in training."""

    shape: Shape
    theta: np.ndarray
    m: np.ndarray
    v: np.ndarray
    t: int = 0


def _shard_trainer(states_bc, trainings: dict[int, Training], epoch: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        net, shard = int(pdf["net"].iloc[0]), int(pdf["_shard"].iloc[0])
        st, how = states_bc.value[net], trainings[net]
        pdf = pdf.sort_values("idx")
        X, Y = _stack_x(pdf["xf"], st.shape.n_in), _stack_y(pdf["y"])
        rng = np.random.default_rng([int(how.seed) & 0xFFFFFFFF, epoch, shard])
        theta, m, v, t, loss_sum = train_epoch(st.theta, st.m, st.v, st.t, X, Y, st.shape, how.opt, how.batch, rng)
        n = len(X)
        rows = []
        for kind, vec in (("theta", theta), ("m", m), ("v", v)):
            for c in range(0, len(vec), CHUNK):
                rows.append((net, shard, kind, c // CHUNK, n, loss_sum if (kind == "theta" and c == 0) else 0.0,
                             (vec[c:c + CHUNK] * n).tolist()))
        rows.append((net, shard, "t", 0, n, 0.0, [float(t - st.t) * n]))
        return pd.DataFrame(rows, columns=[f.name for f in _STATE_SCHEMA.fields])

    return run


def _sum_arrays(col):
    """Sums by place, added in the order of the shards, so that they repeat to the last digit."""
    return F.aggregate(
        F.array_sort(F.collect_list(F.struct("shard", col))),
        F.array_repeat(F.lit(0.0), F.lit(CHUNK)),
        lambda acc, x: F.zip_with(acc, x[col], lambda a, b: F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))),
    )


def _losses(rows: DataFrame, states: dict[int, _State]) -> dict[tuple[int, str], float]:
    """Mean squared forecast error by forecaster and holdout."""
    bc = rows.sparkSession.sparkContext.broadcast(states)

    def run(batches):
        for pdf in batches:
            for net, part in pdf.groupby("net"):
                st = bc.value[int(net)]
                error = (forward(st.theta, _stack_x(part["xf"], st.shape.n_in), st.shape) - _stack_y(part["y"])) ** 2
                yield pd.DataFrame({"net": part["net"], "holdout": part["holdout"], "loss": error.mean(axis=1)})

    losses = rows.select("net", "holdout", "xf", "y").mapInPandas(run, "net int, holdout string, loss double")
    # Rounded, since a sum's last digits depend on the order of its parts.
    found = losses.groupBy("net", "holdout").agg(F.round(F.avg("loss"), 12).alias("loss")).collect()
    bc.unpersist()
    return {(r.net, r.holdout): r.loss for r in found}


def _prediction_udf(theta_bc, shape: Shape):
    def run(batches):
        theta = theta_bc.value
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(y_hat=pd.Series(dtype="object"))
                continue
            y_hat = forward(theta, _stack_x(pdf["xf"], shape.n_in), shape)
            yield pdf.drop(columns=["xf"]).assign(y_hat=list(y_hat))

    return run


def predict(seqs: DataFrame, theta: np.ndarray, shape: Shape) -> DataFrame:
    """Add ``y_hat`` (array<double>) to every sequence row; weights are broadcast, no shuffle."""
    spark = seqs.sparkSession
    bc = spark.sparkContext.broadcast(np.asarray(theta, dtype="float64"))
    schema = T.StructType(seqs.schema.fields + [T.StructField("y_hat", T.ArrayType(T.DoubleType()))])
    # Flat arrays cross to Python as one NumPy array per row instead of nested lists.
    flat = seqs.withColumn("xf", F.flatten("x"))
    return flat.mapInPandas(_prediction_udf(bc, shape), schema)


def mean_squared_error(y, y_hat):
    """Per-row mean of squared differences between two equal-length arrays."""
    sq = F.zip_with(y, y_hat, lambda a, b: (a - b) * (a - b))
    return F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x) / F.size(y)


@dataclass
class ForecasterModel:
    theta: np.ndarray
    shape: Shape
    history: list

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            [(self.shape.n_in, self.shape.hidden, self.shape.n_out, [float(x) for x in self.theta])],
            "n_in int, hidden int, n_out int, theta array<double>",
        ).write.mode("overwrite").parquet(f"{path}/weights")
        history_table(spark, self.history).write.mode("overwrite").parquet(f"{path}/history")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ForecasterModel":
        r = spark.read.parquet(f"{path}/weights").collect()[0]
        return ForecasterModel(np.asarray(r.theta, dtype="float64"), Shape(r.n_in, r.hidden, r.n_out), [])


def window_errors(series: DataFrame, seqs: DataFrame, model: ForecasterModel) -> DataFrame:
    """``(window_start, idx, score)``: each window's forecast error, 0 for windows without a full sequence before them."""
    pred = predict(seqs.select("idx", "x", "y"), model.theta, model.shape)
    errors = pred.select("idx", mean_squared_error(F.col("y"), F.col("y_hat")).alias("error"))
    return series.select("window_start", "idx").join(errors, "idx", "left").select("window_start", "idx", F.coalesce("error", F.lit(0.0)).alias("score"))


def history_table(spark: SparkSession, history: list) -> DataFrame:
    return spark.createDataFrame(history, "epoch int, train_loss double, val_loss double")


def fit(
    seqs: DataFrame,
    epochs: int = 10,
    hidden: int = 50,
    seed: int = 42,
    batch: int = 32,
    shard_size: int = 8192,
    opt: Adam | None = None,
) -> ForecasterModel:
    """Train on rows with holdout 'train'; report the loss on 'validation' rows after each epoch."""
    how = Training(int(epochs), int(hidden), int(seed), int(batch), opt or Adam())
    return fit_many(seqs.withColumn("net", F.lit(0)), {0: how}, shard_size)[0]


def _by_shard(rows: DataFrame) -> GroupedData:
    """``rows`` grouped by forecaster and shard, dealt to a fixed number of tasks: a shard is few bytes but long work."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), "net", "_shard").groupBy("net", "_shard")


def fit_many(seqs: DataFrame, trainings: dict[int, Training], shard_size: int = 8192, keep_best: bool = False) -> dict[int, ForecasterModel]:
    """Train several forecasters, each on the sequences whose ``net`` is its key.

    An epoch of all of them is one Spark job, so small ones train beside large
    ones. By default a model has its last epoch's weights, and its training loss
    is the mean over the steps of an epoch. With ``keep_best`` it has those of the
    epoch with the lowest validation loss, the earliest on ties, and both losses
    are measured over all rows after each epoch, without penalties.
    """
    spark = seqs.sparkSession
    first = seqs.select("x").first()
    if first is None:
        raise ValueError("no sequences to train on: the series needs more windows than the sequence length")
    n_in = len(first["x"][0])
    rows = seqs.select(
        F.col("net").cast("int").alias("net"), "idx", F.flatten("x").alias("xf"), "y", "holdout",
        F.floor(F.col("idx") / F.lit(int(shard_size))).cast("bigint").alias("_shard"),
    ).checkpoint(eager=True)
    train = rows.where("holdout = 'train'")
    measured = rows if keep_best else rows.where("holdout = 'validation'")
    n_train = {r["net"]: r["count"] for r in train.groupBy("net").count().collect()}
    if set(n_train) != set(trainings):
        raise ValueError("no training sequences")
    states = {}
    for net, how in trainings.items():
        shape = Shape(n_in, how.hidden, n_in)
        theta = init_params(shape, how.seed)
        states[net] = _State(shape, theta, np.zeros_like(theta), np.zeros_like(theta))
    models = {net: ForecasterModel(st.theta, st.shape, []) for net, st in states.items()}
    lowest = dict.fromkeys(trainings, math.inf)
    for epoch in range(max(how.epochs for how in trainings.values())):
        going = {net: st for net, st in states.items() if epoch < trainings[net].epochs}
        bc = spark.sparkContext.broadcast(going)
        parts = _by_shard(train.where(F.col("net").isin(*going))).applyInPandas(_shard_trainer(bc, trainings, epoch), _STATE_SCHEMA)
        summed = parts.groupBy("net", "kind", "chunk").agg(F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum"), _sum_arrays("vals").alias("vals")).collect()
        bc.unpersist()
        step_loss = dict.fromkeys(going, 0.0)
        for r in summed:
            st = going[r["net"]]
            if r.kind == "t":
                st.t += int(round(r.vals[0] / r.n))
                continue
            vec = getattr(st, r.kind)
            part = slice(r.chunk * CHUNK, min((r.chunk + 1) * CHUNK, len(vec)))
            setattr(st, r.kind, np.concatenate([vec[:part.start], np.asarray(r.vals[:part.stop - part.start]) / r.n, vec[part.stop:]]))
            step_loss[r["net"]] += r.loss_sum
        losses = _losses(measured.where(F.col("net").isin(*going)), going)
        for net, st in going.items():
            validation = losses.get((net, "validation"))
            loss = losses[net, "train"] if keep_best else step_loss[net] / n_train[net]
            if not np.isfinite(loss):
                raise FloatingPointError("forecaster loss is not finite")
            models[net].history.append((epoch + 1, loss, validation))
            if not keep_best or validation is None or validation < lowest[net]:
                models[net].theta = st.theta
                lowest[net] = math.inf if validation is None else validation
    return models
