"""Sharding along a Hilbert curve over several metadata columns.

Each column is cut into quantiles (texts: of their different values), the cells get their position on a Hilbert curve, and
the sorted curve is cut into shards whose row counts differ by at most one.  Neighbours on
the curve are alike in every dimension, so each shard covers a narrow range of all columns
and a filter on any of them skips most files.

Odd input: nulls take the lowest cell; ties on the curve follow the ``ties`` columns, so
equal texts of one cell stay side by side; repeated rows are placed each; input columns named ``shard``
or ``slot`` are replaced; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.llm.tables import without, written


def curve_steps(dims: int) -> list[int]:
    """The curve as a state machine: for each state and cell, ``next state * 2**dims + position``.

    A state is the corner where the curve enters a cell and the axis along which it leaves;
    both follow from the Gray code of the position (Hamilton's compact Hilbert indices).
    """
    size = 1 << dims

    def rotate_left(x: int, by: int) -> int:
        by %= dims
        return (x << by | x >> (dims - by)) & (size - 1)

    def trailing_ones(x: int) -> int:
        return (x ^ (x + 1)).bit_length() - 1

    position = {w ^ (w >> 1): w for w in range(size)}
    steps = []
    for state in range(size * dims):
        entry, axis = divmod(state, dims)
        for cell in range(size):
            w = position[rotate_left(cell ^ entry, -(axis + 1))]
            start = (w - 1) // 2 * 2 if w else 0
            turn = trailing_ones(w if w % 2 else w - 1) % dims if w else 0
            after = entry ^ rotate_left(start ^ (start >> 1), axis + 1)
            steps.append((after * dims + (axis + turn + 1) % dims) * size + w)
    return steps


def curve_index(cells: list[Column], bits: int) -> Column:
    """Position on the curve of integer cells below ``2**bits``."""
    size = 1 << len(cells)
    steps = F.array(*map(F.lit, curve_steps(len(cells))))

    def descend(state: Column, halving: Column) -> Column:
        corner = sum((F.floor(cell / halving) % 2) * (1 << i) for i, cell in enumerate(cells))
        step = F.get(steps, (state["at"] * size + corner).cast("int"))
        return F.struct((state["index"] * size + step % size).cast("long").alias("index"), F.floor(step / size).cast("long").alias("at"))

    return F.aggregate(F.array(*[F.lit(1 << b) for b in reversed(range(bits))]),
                       F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).cast("long").alias("at")),
                       descend, lambda state: state["index"])


def numbered(df: DataFrame, order: list[str], name: str) -> tuple[DataFrame, Column, int]:
    """``df`` written in order, an expression for each row's rank from 0, and the number of rows.

    One range shuffle orders the rows; a row's rank is its place in its partition plus the rows
    of the partitions before.  The ordered rows are written, because ranks must not change when a
    task is repeated.
    """
    placed = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
                     .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), name)
    counts = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}  # one row per partition
    total, before = 0, {}
    for part in sorted(counts):
        before[part], total = total, total + counts[part]
    offsets = F.array(*[F.lit(before.get(p, 0)).cast("long") for p in range(max(counts, default=0) + 1)])
    return placed, F.get(offsets, F.col("part")) + F.col("place"), total


def text_bounds(df: DataFrame, name: str, cells: int) -> list[tuple[str, int]]:
    """Texts at which a new cell begins, and its number, so that different values spread evenly over the cells.

    Whole values are compared, so a long common start does not make them one.  At most
    ``cells`` - 1 texts reach the driver.
    """
    values = df.select(F.col(f"`{name}`").cast("string").alias("value")).where("value is not null").distinct()
    placed, rank, total = numbered(values, ["value"], "text-values")
    firsts = placed.groupBy(F.floor(rank * cells / max(total, 1)).alias("cell")).agg(F.min("value").alias("value"))
    return [(r["value"], r["cell"]) for r in sorted(firsts.where("cell > 0").collect(), key=lambda r: r["cell"])]


def cells_of(df: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """Each dimension cut into ``2**bits`` cells; null takes the lowest."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = {}
    for name in dimensions:
        kind = df.schema[name].dataType
        if isinstance(kind, (T.NumericType, T.BooleanType, T.TimestampType)):
            numbers[name] = F.col(f"`{name}`").cast("double")
        elif isinstance(kind, T.DateType):
            numbers[name] = F.unix_date(f"`{name}`").cast("double")
    cuts = df.agg(F.lit(0), *[F.percentile_approx(n, shares, 1000).alias(name) for name, n in numbers.items()]).first()
    bounds = dict(zip(numbers, cuts[1:]))
    cells = []
    for name in dimensions:
        if name in numbers:
            value = numbers[name]
            cell = F.size(F.filter(F.array(*map(F.lit, bounds[name] or [])).cast("array<double>"), lambda bound: bound < value))
        else:
            value, firsts = F.col(f"`{name}`").cast("string"), text_bounds(df, name, 1 << bits)
            passed = F.size(F.filter(F.array(*[F.lit(text) for text, _ in firsts]).cast("array<string>"), lambda first: first <= value))
            cell = F.get(F.array(F.lit(0), *[F.lit(number) for _, number in firsts]), passed)
        cells.append(F.when(value.isNull(), 0).otherwise(cell))
    return cells


def hilbert_shards(df: DataFrame, dimensions: list[str], n_shards: int, ties: list[str], bits: int = 5) -> DataFrame:
    """``df`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot``, its place in the shard from 0."""
    df = without(df, ("shard", "slot"))
    keys = [F.col(f"`{name}`").alias(f"tie{i}") for i, name in enumerate(ties)]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), curve_index(cells_of(df, dimensions, bits), bits).alias("curve"), *keys)
    placed, rank, total = numbered(rows, ["curve", *[f"tie{i}" for i in range(len(ties))]], "curve-order")
    sharded = placed.select("row", rank.alias("rank")).withColumn("shard", F.expr(f"rank * {n_shards} div {max(total, 1)}").cast("int"))
    slot = F.expr(f"rank - (shard * {total}L + {n_shards - 1}) div {n_shards}")
    return sharded.select(*[F.col("row")[c].alias(c) for c in df.columns], "shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, rows in curve order, so that file statistics prune on every dimension."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
