"""Ordered log of the operations on a history table, used to replay them without a given drop."""

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from termtide.folder import Folder

UNDO_ACTION = "undo"


class Step(NamedTuple):
    number: int
    action: str
    drops: list[int]


class StepLog:
    """Write-ahead log of steps, numbered from 1. A rerun step keeps its original number."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self) -> list[Step]:
        log_files = [name for name in self._folder.files() if name[0].isdigit()]
        return (
            [Step(*step) for step in json.loads(self._folder.read(log_files[-1]))]
            if log_files
            else []
        )

    def undone(self) -> list[int]:
        """Return the IDs of rolled-back drops, which must never be reloaded."""
        return [
            drop_id
            for step in self.read()
            if step.action == UNDO_ACTION
            for drop_id in step.drops
        ]

    def once(self, action: str, drop_ids: Iterable[int]) -> int:
        """Log an idempotent step, such as a load of the same drops, unless already logged, and return its number."""
        return self.each_once([(action, drop_ids)])[0].number

    def each_once(self, operations: Iterable[tuple[str, Iterable[int]]]) -> list[Step]:
        """Log several steps as ``once`` does, and return them in the given order."""
        operations, steps = [
            (action, *sorted(drop_ids)) for action, drop_ids in operations
        ], self.read()
        steps_by_op = {(step.action, *step.drops): step for step in steps}
        new_ops = [op for op in dict.fromkeys(operations) if op not in steps_by_op]
        steps_by_op |= {
            op: Step(number, op[0], list(op[1:]))
            for number, op in enumerate(new_ops, len(steps) + 1)
        }
        if new_ops:
            self._write([*steps, *map(steps_by_op.get, new_ops)])
        return [steps_by_op[op] for op in operations]

    def latest(self, action: str, drop_ids: Iterable[int] = ()) -> int:
        """Log an overriding step, such as a restatement, unless it is already the last one, and return its number."""
        steps = self.read()
        op = (action, sorted(drop_ids))
        if not steps or steps[-1][1:] != op:
            steps.append(Step(len(steps) + 1, *op))
            self._write(steps)
        return len(steps)

    def _write(self, steps: list[Step]) -> None:
        self._folder.write(f"{len(steps):06}.json", json.dumps(steps).encode())
