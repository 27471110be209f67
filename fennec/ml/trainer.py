"""Data-parallel training of the classifier on Spark (federated averaging).

Each round broadcasts the current weights (a few thousand numbers) with the task
closure; every block of training rows gets ``round_steps`` Adam steps on its own
shuffled mini-batches inside ``mapInArrow``, which returns the block's weights,
Adam moments and row count. The executors average them, weighted by rows, in groups
and then groups of groups, so the driver receives one small vector per round, however
many tasks there are. Batch-normalization running statistics are averaged the same way.

The encoded training rows are exchanged and written once, to the state folder, as a table
partitioned into slices of about two rounds' worth of rows. A row of the table is a whole
block, so a round only reads its own slice (partition pruning), wherever its blocks lie:
a round's work does not grow with the data, and no round exchanges training rows.
The state after every round is saved beside it, and a stopped training resumes
from the last saved round without encoding the rows again.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import asdict, dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.ml import network as N
from fennec.ml.encoding import Encoding, fit_encoding
from fennec.sources import files


@dataclass
class Settings:
    first_layer_size: int = 24
    num_layers: int = 3
    scale_factor: float = 0.7
    embedding_size: int = 4
    batch_size: int = 128
    train_steps: int = 1000
    round_steps: int = 50
    learning_rate: float = 0.001
    seed: int = 42
    num_epochs: float | None = None

    @property
    def hidden_units(self) -> list[int]:
        return N.hidden_units(self.first_layer_size, self.num_layers, self.scale_factor)


def layout_for(encoding: Encoding, settings: Settings) -> N.Layout:
    return N.Layout(encoding.dense_width, encoding.vocab_sizes, settings.embedding_size,
                    settings.hidden_units)


ROUND_SCHEMA = "part long, n long, steps long, params array<double>, m array<double>, v array<double>, loss double"
#: Blocks whose weights one task averages.
AVERAGED = 64


def _block(table):
    """All rows of a block as one row, with the values of each column one after the other."""
    import pyarrow as pa

    # Arrival order after a shuffle varies; a fixed order makes rounds repeatable.
    table = table.take(np.argsort(table["key"].to_numpy(), kind="stable"))
    dense, idx = (table[name].combine_chunks().flatten() for name in ("dense", "idx"))
    values = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
              for x in (dense, idx, table["label"].combine_chunks())]
    return pa.table([table["slice"][:1], table["block"][:1], *values], ["slice", "block", "dense", "idx", "label"])


def write_blocks(rows: DataFrame, encoding: Encoding, seed: int, blocks: int, slices: int, path: str,
                 begin: int = 0, end: int | None = None) -> None:
    """Encode training rows and write the slices from ``begin`` to before ``end``, each in ``blocks`` blocks."""
    end = slices if end is None else end
    key = F.xxhash64(F.lit(seed), "line_id")
    (rows.select(encoding.dense().alias("dense"), encoding.indices().alias("idx"),
                 F.col("label_index").cast("double").alias("label"), key.alias("key"),
                 # The outer hash deals rows as trainings always did, so that models can be repeated.
                 F.pmod(F.hash(F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")), F.lit(blocks)).alias("block"),
                 F.pmod(key, F.lit(slices)).cast("int").alias("slice"))
     .where((F.col("slice") >= begin) & (F.col("slice") < end))
     .repartition((end - begin) * blocks, "slice", "block").groupBy("slice", "block")
     .applyInArrow(_block, "slice int, block int, dense array<double>, idx array<int>, label array<double>")
     .write.mode("errorifexists").partitionBy("slice").parquet(path))


def _weights_batch(part: int, n: int, steps: int, vectors: dict[str, np.ndarray], loss: float):
    import pyarrow as pa

    columns = [pa.array([part]), pa.array([n]), pa.array([steps]), *[pa.array([x.tolist()]) for x in vectors.values()],
               pa.array([float(loss)])]
    return pa.RecordBatch.from_arrays(columns, ["part", "n", "steps", *vectors, "loss"])


def _average_weights(batches):
    """One row for all results of a task, weighted by their rows."""
    import pyarrow as pa

    found = [batch for batch in batches if batch.num_rows]
    if not found:
        return
    # Arrival order after a shuffle varies; a fixed order makes sums repeatable.
    table = pa.Table.from_batches(found).sort_by("part")
    rows = table["n"].to_numpy()
    share = rows / rows.sum()
    vectors = {name: share @ table[name].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
               for name in ("params", "m", "v")}
    yield _weights_batch(table["part"][0].as_py(), int(rows.sum()), int(table["steps"].to_numpy().max()), vectors,
                         share @ table["loss"].to_numpy())


def average(rows: DataFrame, run, tasks: int):
    """Run a round function on the partitions of ``rows``; the average of its results, None without rows."""
    results = rows.mapInArrow(run, ROUND_SCHEMA)
    while tasks > AVERAGED:
        tasks = -(-tasks // AVERAGED)
        results = results.repartition(tasks, F.col("part") % tasks).mapInArrow(_average_weights, ROUND_SCHEMA)
    return results.repartition(1).mapInArrow(_average_weights, ROUND_SCHEMA).first()


def round_function(layout: N.Layout, flat: np.ndarray, m: np.ndarray, v: np.ndarray, t0: int,
                   settings: Settings, round_index: int, once: bool = False, limit: int | None = None):
    """What is done with each block in a round: ``round_steps`` mini-batches of its rows.

    With ``once`` all its rows are visited exactly once instead, for ``limit`` mini-batches at most.
    """
    frozen = layout.running_stats_mask()
    dense_width, n_idx = layout.dense_width, len(layout.vocab_sizes)

    def train_block(block: int, dense: np.ndarray, idx: np.ndarray, y: np.ndarray):
        n = len(y)
        rng = np.random.default_rng([settings.seed, round_index, block])
        w, mm, vv = flat.copy(), m.copy(), v.copy()
        bs = min(settings.batch_size, n)

        def drawn():
            order, pos = rng.permutation(n), 0
            for _ in range(settings.round_steps):
                if pos + bs > n:
                    order, pos = rng.permutation(n), 0
                yield order[pos:pos + bs]
                pos += bs

        chosen = np.array_split(rng.permutation(n), n // bs)[:limit] if once else drawn()
        losses, used = [], 0
        for step, sel in enumerate(chosen):
            loss, grad, stats = N.loss_and_grad(layout, w, dense[sel], idx[sel], y[sel])
            N.adam_update(w, grad, mm, vv, t0 + step + 1, settings.learning_rate, frozen)
            N.update_running_stats(layout, w, stats)
            losses.append(loss)
            used += len(sel)
        return _weights_batch(block, used if once else n, len(losses), {"params": w, "m": mm, "v": vv}, np.mean(losses))

    def run(batches):
        for batch in batches:
            for i, block in enumerate(batch.column("block").to_pylist()):
                dense, idx, y = (batch.column(name)[i].values.to_numpy(zero_copy_only=False)
                                 for name in ("dense", "idx", "label"))
                yield train_block(block, dense.reshape(-1, dense_width), idx.astype(np.int64).reshape(-1, n_idx), y)
    return run


def _save_state(spark: SparkSession, state_dir: str, round_index: int, doc: dict) -> None:
    """Save one round's state as a small file that appears complete or not at all."""
    files.write_small_file(spark, f"{state_dir}/round={round_index:06d}.json", json.dumps(doc))


def _complete_encoded(spark: SparkSession, state_dir: str) -> list[tuple[int, int, int, str]]:
    """Completely written encoded tables: the slice each ends before, task and slice counts, path."""
    found = []
    for name in files.list_dirs(spark, state_dir):
        if name.startswith("encoded-") and files.exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            _, parts, slices, end, _ = name.split("-", 4)
            found.append((int(end[1:]), int(parts[1:]), int(slices[1:]), f"{state_dir}/{name}"))
    return sorted(found)


def _load_latest_state(spark: SparkSession, state_dir: str) -> tuple[int, dict] | None:
    rounds = [n for n in files.list_names(spark, state_dir) if n.startswith("round=") and n.endswith(".json")]
    if not rounds:
        return None
    name = rounds[-1]
    return int(name[len("round="):-len(".json")]), json.loads(files.read_small_file(spark, f"{state_dir}/{name}"))


def _same_run(saved: dict | None, settings: Settings) -> bool:
    """A saved state continues this run when every setting but the step budget agrees."""
    if saved is None:
        return False
    mine = asdict(settings)
    return all(saved.get(k) == v for k, v in mine.items() if k != "train_steps")


def encode_rows(rows: DataFrame, encoding: Encoding, keep: list[str]) -> DataFrame:
    return rows.select(*keep, encoding.dense().alias("dense"), encoding.indices().alias("idx"))


def train(spark: SparkSession, train_rows: DataFrame, settings: Settings, state_dir: str,
          log=None, encoding: Encoding | None = None, encoded_dir: str | None = None):
    """Fit the encoding and the network on ``train_rows`` (label_index 0 or 1 only).

    Training runs ``train_steps`` mini-batch steps per block (or stops earlier after
    ``num_epochs`` passes over the rows, when set), so the rows visited are
    blocks x steps x batch size; raise ``train_steps`` to visit more of a large
    table. Returns the trained ``PropensityModel``. Rows with any other label are
    refused.

    Trainings on the same rows that differ only in the network's shape can share the
    ``encoding`` of the first one and a folder ``encoded_dir`` for the encoded rows, which
    are then written once.
    """
    from fennec.ml.model import PropensityModel

    encoded_dir = encoded_dir or state_dir

    # Decoded once, read twice (fitting, then encoding); lost blocks are recomputed.
    usable = train_rows.where(F.col("label_index").isin(0, 1)).persist(StorageLevel.MEMORY_AND_DISK)
    encoding = encoding or fit_encoding(usable)
    n_rows = encoding.n_rows
    if n_rows == 0:
        usable.unpersist()
        raise ValueError("no training rows with a usable label")
    # As many blocks as the cluster shuffles to, fewer if they had less than a few batches each.
    max_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(max_parts, n_rows // (settings.batch_size * 4)))
    # A round uses round_steps batches per block; slices hold about two rounds' worth,
    # so each round reads one slice of the encoded table instead of all of it.
    rows_per_round = parts * settings.round_steps * settings.batch_size * 2
    n_slices = max(1, n_rows // rows_per_round)
    encoded_tables = _complete_encoded(spark, encoded_dir)
    if encoded_tables:
        # Resuming: keep the layout the rows were written with.
        _, parts, n_slices, _ = encoded_tables[0]
    # Stop at the step limit, or earlier at the epoch limit when one is set: every
    # round consumes parts x round_steps x batch_size rows.
    rounds = max(1, math.ceil(settings.train_steps / settings.round_steps))
    if settings.num_epochs is not None:
        per_round = parts * settings.round_steps * settings.batch_size
        rounds = max(1, min(rounds, math.ceil(settings.num_epochs * n_rows / per_round)))
    # Only slices that some round reads are written; a longer training adds the next ones.
    begin, end = encoded_tables[-1][0] if encoded_tables else 0, min(n_slices, rounds)
    if begin < end:
        # A new folder each time: a folder left half-written by a stopped run is
        # never overwritten, only ignored. Its name records the layout.
        data_path = f"{encoded_dir}/encoded-p{parts}-s{n_slices}-e{end}-{uuid.uuid4().hex[:12]}"
        write_blocks(usable, encoding, settings.seed, parts, n_slices, data_path, begin, end)
        encoded_tables.append((end, parts, n_slices, data_path))
    usable.unpersist()
    tables = [(end, spark.read.parquet(path)) for end, _, _, path in encoded_tables]

    layout = layout_for(encoding, settings)
    saved = _load_latest_state(spark, state_dir)
    if saved is not None and not _same_run(saved[1].get("settings"), settings):
        raise ValueError(f"{state_dir} holds the state of a training run with other settings; "
                         "use a new state folder")
    if saved is not None:
        start = saved[0] + 1
        flat = np.array(saved[1]["params"])
        m, v, t = np.array(saved[1]["m"]), np.array(saved[1]["v"]), int(saved[1]["t"])
    else:
        start, t = 0, 0
        flat = N.init_params(layout, settings.seed)
        m, v = np.zeros(layout.size), np.zeros(layout.size)
    for r in range(start, rounds):
        fn = round_function(layout, flat, m, v, t, settings, r)
        table = next(t for end, t in tables if r % n_slices < end)
        result = average(table.where(F.col("slice") == F.lit(r % n_slices)).drop("slice"), fn, parts)
        if result is None:
            raise ValueError(f"slice {r % n_slices} of the encoded rows is empty")
        flat, m, v = (np.array(result[name]) for name in ("params", "m", "v"))
        t += settings.round_steps
        loss = result["loss"]
        _save_state(spark, state_dir, r, {"settings": asdict(settings), "params": flat.tolist(),
                                          "m": m.tolist(), "v": v.tolist(), "t": t, "loss": loss})
        if log:
            log(f"round {r + 1}/{rounds} loss {loss:.4f}")
    return PropensityModel(encoding, settings, flat)
