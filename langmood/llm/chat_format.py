"""Repair the roles of conversations at minimum cost, then render them.

Legal conversations follow an automaton: an optional system turn, then user
and assistant in turns. For every message, dynamic programming chooses among
keeping it, giving it another role, merging it into the turn before, and
putting an empty turn before it.

A message acts on the costs of the automaton's states as a small matrix, and
such matrices combine in any grouping. So a long conversation is worked on in
runs: each run is summed up as one matrix, the matrices tell in which state
each run begins and ends, and then every run is repaired on its own.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.llm.expressions import map_batches, share_package, stored

ROLES = ("system", "user", "assistant")
START = 3  # the state before the first turn; others are the last turn's role
#: Role that may follow each state.
LEGAL = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, NAME_UNKNOWN, INSERT = 1.0, 3.0, 1.0, 2.0
RUN_MESSAGES = 20_000
_REPAIRED = "conv_id long, run long, position long, turn long, role string, action string, rendered string"


def _steps() -> tuple[np.ndarray, dict]:
    """Costs [message role, state before, state after] and the action behind each.

    Message roles are those of ``ROLES`` and, last, any other. An action is
    (name, roles of the empty turns put before).
    """
    costs, actions = np.full((4, 4, 4), np.inf), {}
    for said, before, after in itertools.product(range(4), range(4), range(3)):
        renamed = 0.0 if said == after else NAME_UNKNOWN if said == 3 else RELABEL
        options = [(renamed + MERGE, "merge", ())] if before == after else []
        for count in range(3):
            for empty in itertools.product(range(3), repeat=count):
                path = (before, *empty, after)
                if all(b in LEGAL[a] for a, b in itertools.pairwise(path)):
                    options.append((renamed + INSERT * count, "relabel" if renamed else "keep", empty))
        if options:
            best = min(options, key=lambda o: o[0])
            costs[said, before, after], actions[said, before, after] = best[0], best[1:]
    return costs, actions


COSTS, ACTIONS = _steps()


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least cost over both matrices, one after the other."""
    return (first[:, :, None] + second[None, :, :]).min(axis=1)


def _codes(roles: pa.Array) -> np.ndarray:
    names = [(r or "").strip().lower() for r in roles.to_pylist()]
    return np.array([ROLES.index(n) if n in ROLES else 3 for n in names], np.int64)


def states(said: np.ndarray, before: int, after: int | None) -> np.ndarray:
    """The cheapest state after each message, from one given state to another (or any)."""
    cost = np.full(4, np.inf)
    cost[before] = 0
    back = np.empty((len(said), 4), np.int8)
    for k, role in enumerate(said.tolist()):
        total = cost[:, None] + COSTS[role]
        back[k], cost = total.argmin(axis=0), total.min(axis=0)
    state = int(cost.argmin()) if after is None else after
    out = np.empty(len(said), np.int64)
    for k in reversed(range(len(said))):
        out[k], state = state, back[k, state]
    return out


def escaped(text: str) -> str:
    """A message in which nothing reads as a turn marker; replacing ``<||`` by ``<|`` gives it back."""
    return text.replace("<|", "<||")


def _ordered(messages: DataFrame) -> DataFrame:
    """Messages in order, cut into runs; a run lies within one conversation.

    ``task`` gathers whole runs up to about ``RUN_MESSAGES`` messages.
    """

    def number(batches):
        part, last, run, position = TaskContext.get().partitionId() << 33, object(), -1, 0
        task, size = 0, 0
        for batch in batches:
            places = []
            for conv in batch["conv_id"].to_pylist():
                if conv != last or position + 1 == RUN_MESSAGES:
                    last, run, position = conv, run + 1, -1
                    if size >= RUN_MESSAGES:
                        task, size = task + 1, 0
                position += 1
                size += 1
                places.append((part + run, position, part + task))
            columns = [pa.array(c, pa.int64()) for c in zip(*places, strict=True)] if places else [pa.array([], pa.int64())] * 3
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, "run", "position", "task"])

    keys = ["conv_id", "turn", "role", "hash"]
    messages = messages.select(*(F.col(c).cast(t) for c, t in (("conv_id", "long"), ("turn", "long"), ("role", "string"), ("text", "string"))))
    ordered = messages.withColumn("hash", F.xxhash64("text")).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("hash")
    return stored(map_batches(ordered, number, "conv_id long, turn long, role string, text string, run long, position long, task long"), "messages")


def _run_edges(messages: DataFrame) -> DataFrame:
    """The states in which each run of a conversation begins and ends.

    Only conversations of several runs are looked at: one row for each run.
    """
    spans = messages.groupBy("conv_id").agg(F.min("run").alias("low"), F.max("run").alias("high")).where("low < high").select(F.col("conv_id").alias("long_id"))
    long = messages.join(spans, F.col("conv_id").eqNullSafe(F.col("long_id"))).select("conv_id", "run", "position", "role")

    def sum_up(run: pa.Table) -> pa.Table:
        run = run.sort_by("position")
        total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
        for role in _codes(run["role"]).tolist():
            total = combine(total, COSTS[role])
        return pa.table({"conv_id": run["conv_id"][:1], "run": run["run"][:1], "costs": pa.array([total.reshape(-1).tolist()])})

    def connect(runs: pa.Table) -> pa.Table:
        runs = runs.sort_by("run")
        costs = np.array(runs["costs"].to_pylist()).reshape(-1, 4, 4)
        cost, back = np.array([np.inf, np.inf, np.inf, 0.0]), []
        for matrix in costs:
            total = cost[:, None] + matrix
            back.append(total.argmin(axis=0))
            cost = total.min(axis=0)
        edges = [int(cost.argmin())]
        for step in reversed(back):
            edges.append(int(step[edges[-1]]))
        edges.reverse()
        return pa.table({"run": runs["run"], "before": pa.array(edges[:-1], pa.int32()), "after": pa.array(edges[1:], pa.int32())})

    share_package(messages.sparkSession)
    runs = long.groupBy("run").applyInArrow(sum_up, "conv_id long, run long, costs array<double>")
    return runs.groupBy("conv_id").applyInArrow(connect, "run long, before int, after int")


def format_conversations(messages: DataFrame) -> DataFrame:
    """Every message with its repaired ``role``, the ``action`` and its rendering.

    The ``rendered`` texts of a conversation, in the order of ``run`` and
    ``position``, are the whole conversation: ``<|role|>`` opens a turn, a
    merged message follows on a new line, and empty turns stand where they
    were put in. A message that holds ``<|`` opens no turn, see ``escaped``. Messages are taken by turn, then role and text; null turns
    come first, null text is empty, messages with a null ``conv_id`` are one
    conversation. Unknown and null roles are given one that fits.
    """
    ordered = _ordered(messages)

    def repair(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("run", "ascending"), ("position", "ascending")])
        runs, said = batch["run"].to_numpy(), _codes(batch["role"])
        starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
        roles, actions, texts = [], [], []
        contents, before_all, after_all = (batch[c].to_pylist() for c in ("text", "before", "after"))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(runs)], strict=True):
            before = START if before_all[start] is None else before_all[start]
            for k, after in enumerate(states(said[start:end], before, after_all[start]).tolist(), start):
                action, empty = ACTIONS[int(said[k]), before, after]
                turns = "".join(f"<|{ROLES[role]}|>\n" for role in empty)
                head = "" if action == "merge" else f"{turns}<|{ROLES[after]}|>\n"
                roles.append(ROLES[after])
                actions.append("insert" if empty else action)
                texts.append(f"{head}{escaped(contents[k] or '')}\n")
                before = after
        return pa.table([batch["conv_id"], batch["run"], batch["position"], batch["turn"], roles, actions, texts], ["conv_id", "run", "position", "turn", "role", "action", "rendered"])

    runs = ordered.join(_run_edges(ordered), "run", "left")
    share_package(messages.sparkSession)
    return runs.groupBy("task").applyInArrow(lambda batch: repair(batch.drop(["task"])), _REPAIRED)


def corpus_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations, repaired and rendered."""
    return format_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
