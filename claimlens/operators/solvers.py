"""Fits many penalised linear models together, in passes over the rows that all of them share.

Each pass adds up every model's loss, slope and curvature at its current coefficients.  The tasks do
that with matrix products over batches of rows, so a pass over many models costs little more than
reading the rows, and only these sums leave a task.  Each model then takes a Newton step on its own
objective (see :mod:`claimlens.operators.models`); one with an L1 penalty minimises the penalised
quadratic model instead, which leaves exact zeros.  Near the optimum, steps reuse the last curvature,
and passes then need the slopes only.

Handing rows to Python one by one costs more than the products themselves.  A table that many passes read is
therefore stored in blocks of rows (:func:`gather`), which tasks use without converting them again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimlens.operators.features import FeatureEncoder
from claimlens.preset import ModelSpec

MAX_PASSES = 100
# A model is fitted when a step changes no coefficient by more than this.
STEP_TOLERANCE = 1e-9
# Steps shorter than this leave the curvature nearly as it was.
SHORT_STEP = 0.03
# Rows that a task multiplies at once; their matrix stays in the processor's cache.
BATCH_ROWS = 4096


@dataclass
class Fit:
    """One model on its way to the optimum; position 0 of ``beta`` is the intercept."""

    spec: ModelSpec
    reg_param: float
    weight: str | None = None
    total: float = 0.0  # sum of the weights
    beta: np.ndarray | None = None
    penalty: np.ndarray | None = None  # L1 weights, or the diagonal of the L2 curvature
    free: np.ndarray | None = None  # features that vary
    before: np.ndarray | None = None
    objective: float = np.inf
    curvature: np.ndarray | None = None
    step: float = np.inf
    renew: bool = True
    done: bool = False

    def start(self, total: float, squares: float, x: np.ndarray, xx: np.ndarray, y: float, yy: float) -> None:
        """Set the penalty and a first point from weighted sums over the rows."""
        if not total > 0:
            raise ValueError("no rows to fit a model on")
        self.total = total
        mean, spread = x / total, np.maximum(xx / total - (x / total) ** 2, 0.0)
        spread[spread <= 1e-14 * xx / total] = 0.0
        self.free = spread > 0
        self.free[0] = True
        level, label_spread = y / total, np.sqrt(max(yy / total - (y / total) ** 2, 0.0))
        family, l1 = self.spec.family, self.spec.penalty == "l1"
        if family == "logistic":
            spread = spread * total / max(total - squares / total, 1e-300)
        if family == "poisson":
            self.penalty = np.full(len(mean), self.reg_param * level)
        elif l1:
            self.penalty = self.reg_param * np.sqrt(spread)
        else:
            self.penalty = self.reg_param * spread / (label_spread if family == "linear" and label_spread else 1.0)
        self.penalty[0] = 0.0
        flat = label_spread <= 1e-12 * abs(level) if family == "linear" else family == "logistic" and level in (0.0, 1.0)
        if self.beta is None or flat:
            self.beta = np.zeros(len(mean))
            with np.errstate(divide="ignore"):
                links = {"poisson": np.log, "linear": float, "logistic": lambda p: np.log(p) - np.log1p(-p)}
                self.beta[0] = links[family](level)
        self.done = bool(flat)

    def advance(self, loss: float, slope: np.ndarray, curvature: np.ndarray | None) -> None:
        """Take the next step, given the mean loss, slope and, when renewed, curvature at ``beta``."""
        l1 = self.spec.penalty == "l1"
        size = np.abs(self.beta) if l1 else self.beta**2 / 2
        objective = loss + self.penalty @ size
        if self.before is not None and self.step > 1e-6 and not objective <= self.objective + 1e-12 * abs(self.objective):
            self.beta, self.step, self.renew = (self.beta + self.before) / 2, self.step / 2, True
            return
        if curvature is not None:
            self.curvature = curvature
        on = np.flatnonzero(self.free)
        h, g, at, pen = self.curvature[np.ix_(on, on)], slope[on], self.beta[on], self.penalty[on]
        new = np.zeros_like(self.beta)
        if l1:
            new[on] = lasso(h, h @ at - g, pen, at)
        else:
            new[on] = at - np.linalg.lstsq(h + np.diag(pen), g + pen * at, rcond=None)[0]
        step = float(np.max(np.abs(new - self.beta)))
        # A linear model's loss is quadratic, so its first step ends at the optimum.
        self.done = step <= STEP_TOLERANCE * (1 + np.max(np.abs(new))) or self.spec.family == "linear"
        self.renew = step > SHORT_STEP or (curvature is None and step > self.step / 4)
        self.before, self.beta, self.objective, self.step = self.beta, new, objective, step


def lasso(h: np.ndarray, c: np.ndarray, penalty: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The b that minimises b·h·b/2 - c·b + Σ penalty·|b|.

    Coordinate descent finds which coefficients are zero and the signs of the others; these then
    solve a linear system.
    """
    b = start.copy()
    slope = h @ b - c
    for sweep in range(10_000):
        largest = 0.0
        for j in range(len(b)):
            if h[j, j] <= 0:
                continue
            z = h[j, j] * b[j] - slope[j]
            value = np.sign(z) * max(abs(z) - penalty[j], 0.0) / h[j, j]
            if value != b[j]:
                largest = max(largest, abs(value - b[j]))
                slope += h[:, j] * (value - b[j])
                b[j] = value
        if sweep % 10 == 9 or largest < 1e-13:
            on = (b != 0) | (penalty == 0)
            exact = np.zeros_like(b)
            exact[on] = np.linalg.lstsq(h[np.ix_(on, on)], (c - penalty * np.sign(b))[on], rcond=None)[0]
            same_signs = np.all((np.sign(exact) == np.sign(b)) | (penalty == 0))
            if same_signs and np.all(np.abs(h @ exact - c)[~on] <= penalty[~on] * (1 + 1e-9)):
                return exact
            if largest < 1e-13:
                break
    return b


def _rows_reader(numeric: int, columns: Sequence[str]) -> Callable:
    """A function that splits a batch of packed rows into numbers, level numbers (a row for each category) and named columns.

    Whole numbers of one byte stay so; other columns become doubles.
    """

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        packed = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        values = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in columns}
        values = {c: v if v.dtype == np.int8 else v.astype(float) for c, v in values.items()}
        return packed[:, :numeric], packed[:, numeric:].T.astype(np.int16), values

    return read


def gather(design: DataFrame, numeric: int) -> DataFrame:
    """``design`` in blocks of some thousand rows, each with rows of one ``part`` (a column of small whole numbers).

    A block holds the bytes of one NumPy array for each column.  All passes accept a table in this form.
    """
    columns = [c for c in design.columns if c not in ("features", "part")]
    read, batch_rows = _rows_reader(numeric, columns), BATCH_ROWS

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[list[np.ndarray]]] = {}

        def block(part: int) -> pa.RecordBatch:
            pieces = waiting.pop(part)
            numbers, levels = np.concatenate([p[0] for p in pieces]), np.concatenate([p[1] for p in pieces], axis=1)
            arrays = [numbers, levels, *[np.concatenate(c) for c in list(zip(*pieces))[2:]]]
            data = [pa.array([a.tobytes()], pa.binary()) for a in arrays]
            names = ["part", "block_rows", "numbers", "levels", *columns]
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([len(numbers)], pa.int32()), *data], names)

        for batch in batches:
            numbers, levels, values = read(batch)
            parts = batch.column("part").to_numpy(zero_copy_only=False)
            for part in np.unique(parts).tolist():
                mine = np.flatnonzero(parts == part)
                waiting.setdefault(part, []).append([numbers[mine], levels[:, mine], *[values[c][mine] for c in columns]])
                if sum(len(p[0]) for p in waiting[part]) >= batch_rows:
                    yield block(part)
        for part in list(waiting):
            yield block(part)

    schema = ", ".join(["part int, block_rows int, numbers binary, levels binary", *[f"`{c}` binary" for c in columns]])
    return design.mapInArrow(within_task, schema)


def _sums(design: DataFrame, encoder: FeatureEncoder, columns: Sequence[str], add: Callable) -> dict[int, np.ndarray]:
    """Add up what ``add`` returns for each batch of rows: vectors by number.

    ``add`` gets the model matrix (intercept first), each row's level numbers and the named columns.  Functions are nested so
    that they ship to the Python workers by value.
    """
    numeric, widths = len(encoder.numeric), _widths(encoder)
    means = np.array(encoder.scaler.means, float)
    # A number that doesn't vary counts as 0.
    deviations = np.array([s or np.inf for s in encoder.scaler.stds], float)

    def matrix(numbers: np.ndarray, levels: np.ndarray) -> np.ndarray:
        x = np.zeros((len(numbers), 1 + numeric + sum(widths)))
        x[:, 0] = 1.0
        x[:, 1 : 1 + numeric] = (numbers - means) / deviations
        at = 1 + numeric
        for j, width in enumerate(widths):
            hot = np.flatnonzero(levels[j] < width)
            x[hot, at + levels[j][hot]] = 1.0
            at += width
        return x

    in_blocks = "block_rows" in design.columns
    read, batch_rows = _rows_reader(numeric, columns), BATCH_ROWS

    def stored(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
        for i, n in enumerate(batch.column("block_rows").to_pylist()):
            numbers = np.frombuffer(batch.column("numbers")[i].as_buffer()).reshape(n, -1)
            levels = np.zeros((0, n), np.int16)
            if widths:
                levels = np.frombuffer(batch.column("levels")[i].as_buffer(), np.int16).reshape(-1, n)
            bytes_of = {c: batch.column(c)[i].as_buffer() for c in columns if c != "part"}
            values = {c: np.frombuffer(v, np.int8 if v.size == n else float) for c, v in bytes_of.items()}
            yield numbers, levels, values | {"part": np.full(n, batch.column("part")[i].as_py())} if "part" in columns else values

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for numbers, levels, values in stored(batch) if in_blocks else [read(batch)]:
                for start in range(0, len(numbers), batch_rows):
                    rows = slice(start, start + batch_rows)
                    at = levels[:, rows].astype(np.int64)
                    named = {c: np.asarray(v[rows], float) for c, v in values.items()}
                    for k, v in add(matrix(numbers[rows], at), at, named).items():
                        totals[k] = totals[k] + v if k in totals else v
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.list_(pa.float64()))], ["fit", "sums"]
            )

    def over_tasks(table: pa.Table) -> pa.Table:
        total = np.sum([np.asarray(v) for v in table.column("sums").to_pylist()], axis=0)
        return pa.table({"fit": table.column("fit").slice(0, 1), "sums": pa.array([total], pa.list_(pa.float64()))})

    schema = "fit int, sums array<double>"
    packed = ["block_rows", "numbers", "levels"] if in_blocks else ["features"]
    parts = design.select(*packed, *columns).mapInArrow(within_task, schema)
    return {r["fit"]: np.array(r["sums"]) for r in parts.groupBy("fit").applyInArrow(over_tasks, schema).collect()}


def _widths(encoder: FeatureEncoder) -> list[int]:
    return [encoder.vocab.width(c) for c in encoder.categorical]


def _start(design: DataFrame, encoder: FeatureEncoder, fits: Sequence[Fit]) -> None:
    weights = sorted({f.weight for f in fits}, key=str)
    targets = sorted({f.spec.target for f in fits})
    names = encoder.numeric

    def add(x: np.ndarray, levels: np.ndarray, values: dict[str, np.ndarray]) -> dict[int, np.ndarray]:
        missing = np.flatnonzero(np.isnan(x[:, 1 : 1 + len(names)]).any(axis=0))
        if len(missing):
            raise ValueError(f"numeric column {names[missing[0]]} holds no number")
        w = np.column_stack([np.ones(len(x)) if c is None else values[c] for c in weights])
        y = np.column_stack([values[t] for t in targets])
        parts = [w.sum(0)[None], (w * w).sum(0)[None], x.T @ w, (x * x).T @ w, y.T @ w, (y * y).T @ w]
        return dict(enumerate(np.vstack(parts).T))

    sums = _sums(design, encoder, [*targets, *[w for w in weights if w]], add)
    width = 1 + encoder.width
    for f in fits:
        s = sums.get(weights.index(f.weight), np.zeros(2 + 2 * width + 2 * len(targets)))
        labels, t = s[2 + 2 * width :], targets.index(f.spec.target)
        f.start(s[0], s[1], s[2 : 2 + width], s[2 + width : 2 + 2 * width], labels[t], labels[len(targets) + t])


def _advance(design: DataFrame, encoder: FeatureEncoder, fits: Sequence[Fit]) -> None:
    """One pass over the rows and one step of each of ``fits``."""
    widths = _widths(encoder)
    betas = np.column_stack([f.beta for f in fits])
    plans = []
    shared: dict[str | None, int] = {}  # linear models with the same weights have the same curvature
    for k, f in enumerate(fits):
        source = shared.setdefault(f.weight, k) if f.spec.family == "linear" else k
        plans.append((f.spec.family, f.spec.target, f.weight, f.renew and source == k))
    columns = sorted({p[1] for p in plans} | {p[2] for p in plans if p[2]})
    first = 1 + len(encoder.numeric)
    blocks = [slice(first + sum(widths[:j]), first + sum(widths[: j + 1])) for j in range(len(widths))]

    def weighted_products(x: np.ndarray, w: np.ndarray, tables: list) -> np.ndarray:
        """x'·diag(w)·x.  Indicators only need sums of w by level, and by pair of levels."""
        out = np.zeros((x.shape[1], x.shape[1]))
        out[:first] = (x[:, :first] * w[:, None]).T @ x
        out[first:, :first] = out[:first, first:].T
        out[range(first, len(out)), range(first, len(out))] = out[0, first:]
        for i, j, pairs in tables:
            shape = widths[i] + 1, widths[j] + 1
            sums = np.bincount(pairs, w, shape[0] * shape[1]).reshape(shape)[:-1, :-1]
            out[blocks[i], blocks[j]], out[blocks[j], blocks[i]] = sums, sums.T
        return out

    def add(x: np.ndarray, levels: np.ndarray, values: dict[str, np.ndarray]) -> dict[int, np.ndarray]:
        etas = np.asfortranarray(x @ betas)
        tables = [(i, j, levels[i] * (widths[j] + 1) + levels[j]) for i in range(len(widths)) for j in range(i)]
        residuals, losses, curves = np.empty_like(etas), [], {}
        for k, (family, target, weight, renew) in enumerate(plans):
            eta, y = etas[:, k], values[target]
            if family == "poisson":
                with np.errstate(over="ignore"):
                    mu = np.exp(eta)
                loss, curve = mu - y * eta, mu
            elif family == "logistic":
                small = np.exp(-np.abs(eta))
                mu = np.where(eta >= 0, 1.0, small) / (1.0 + small)
                loss, curve = np.maximum(eta, 0.0) + np.log1p(small) - y * eta, mu * (1.0 - mu)
            else:
                mu, loss, curve = eta, (y - eta) ** 2 / 2, np.ones(len(x))
            residual = mu - y
            if weight:
                loss, residual, curve = loss * values[weight], residual * values[weight], curve * values[weight]
            residuals[:, k] = residual
            losses.append(loss.sum())
            if renew:
                curves[k] = weighted_products(x, curve, tables)
        slopes = x.T @ residuals
        return {k: np.concatenate([[losses[k]], slopes[:, k], curves[k].ravel() if k in curves else []]) for k in range(len(plans))}

    sums = _sums(design, encoder, columns, add)
    width = len(betas)
    for k, f in enumerate(fits):
        source = shared[f.weight] if f.spec.family == "linear" else k
        s, h = sums[k] / f.total, sums[source][1 + width :] / f.total
        f.advance(s[0], s[1 : 1 + width], h.reshape(width, width) if len(h) else None)


def solve(design: DataFrame, encoder: FeatureEncoder, fits: Sequence[Fit]) -> None:
    """Fit all of ``fits`` on the rows of ``design``, leaving the coefficients in their ``beta``.

    ``design`` has the packed ``features`` of ``encoder`` with the label and weight columns, as rows or in
    blocks (:func:`gather`).
    """
    _start(design, encoder, fits)
    for _ in range(MAX_PASSES):
        active = [f for f in fits if not f.done]
        if not active:
            return
        _advance(design, encoder, active)


def measure(
    design: DataFrame, encoder: FeatureEncoder, models: Sequence[tuple[ModelSpec, Sequence[float]]]
) -> dict[int, list[float | None]]:
    """Each model's RMSE or accuracy on the rows of each ``part`` (a column of small whole numbers), in one pass.

    A model is given with its coefficients, intercept first.  Rows without a label are left out.
    """
    betas = np.column_stack([beta for _, beta in models])
    specs = [(spec.family, spec.target, spec.metric) for spec, _ in models]

    def add(x: np.ndarray, levels: np.ndarray, values: dict[str, np.ndarray]) -> dict[int, np.ndarray]:
        etas = np.asfortranarray(x @ betas)
        scores = np.empty_like(etas)
        for k, (family, target, metric) in enumerate(specs):
            eta = etas[:, k]
            with np.errstate(over="ignore"):
                if family == "poisson":
                    eta = np.exp(eta)
                elif family == "logistic":
                    eta = 1.0 / (1.0 + np.exp(-eta)) > 0.5
            y = values[target]
            scores[:, k] = (y - eta) ** 2 if metric == "rmse" else np.where(np.isnan(y), np.nan, y == eta)
        sums = {}
        for p in np.unique(values["part"]):
            mine = scores[values["part"] == p]
            known = np.column_stack([~np.isnan(values[target][values["part"] == p]) for _, target, _ in specs])
            sums[int(p)] = np.concatenate([known.sum(0), np.where(known, mine, 0.0).sum(0)])
        return sums

    columns = sorted({spec.target for spec, _ in models} | {"part"})
    found = {}
    for p, s in _sums(design, encoder, columns, add).items():
        means = [total / n if n else None for n, total in zip(s[: len(models)].tolist(), s[len(models) :].tolist())]
        found[p] = [float(np.sqrt(m)) if m is not None and spec.metric == "rmse" else m for m, (spec, _) in zip(means, models)]
    return found
