"""Hand texts to Python in slices of bounded size, so that a task's memory does not depend on its partition."""

import inspect
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxtally.operators.sizing import measure
from rxtally.schema import quoted

ID_COLUMNS = ("doc_id",)
# Arrays with a number for each byte of a slice of this size stay close to the processor's cache.
SLICE_BYTES = 1 << 20
# What a row counts for besides its text, which bounds the rows of a slice of very short texts.
_ROW_BYTES = 64


def carried(carry: Sequence[str], results: Iterable[str]) -> list[str]:
    """The columns of `carry` that no result column replaces."""
    taken = {name.lower() for name in results}
    return [name for name in dict.fromkeys(carry) if name.lower() not in taken]


def carrying_any_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator's `carry` columns travel under new names, so that none clashes with its working columns."""
    signature = inspect.signature(operator)

    @wraps(operator)
    def run(*arguments, **options) -> DataFrame:
        call = signature.bind(*arguments, **options)
        call.apply_defaults()
        carry = call.arguments["carry"]
        source = next(iter(call.arguments))
        aliases = {
            name: (
                name if name in (*ID_COLUMNS, "text") else f"carried_{uuid.uuid4().hex}"
            )
            for name in carry
        }
        copies = (
            col(quoted(name)).alias(alias)
            for name, alias in aliases.items()
            if alias != name
        )
        call.arguments.update(
            {
                source: call.arguments[source].select("*", *copies),
                "carry": list(aliases.values()),
            }
        )
        result = operator(*call.args, **call.kwargs)
        added = [name for name in result.columns if name not in aliases.values()]
        return result.select(
            *(col(aliases[name]).alias(name) for name in carried(carry, added)), *added
        )

    return run


def collect_distinct_chunks(frame: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """The distinct rows of a frame, measured and fetched in one or more parts of about `part_bytes`, one at a time."""
    rows = measure(frame.distinct())
    parts = max(1, math.ceil(rows.size_bytes / part_bytes))
    for part in range(parts):
        yield rows.frame.where(
            pmod(xxhash64(*frame.columns), lit(parts)) == part
        ).toArrow()


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a table of packed blocks, one by one."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    measured: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most `slice_bytes` in the column `measured`. A longer row goes alone."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[measured]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        ends, start = np.cumsum(sizes), 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        ends, ends[start] - sizes[start] + slice_bytes, "right"
                    )
                ),
            )
            yield batch.slice(start, stop - start)
            start = stop


def get_utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch in UTF-8. Null is empty."""
    return batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def map_slices(
    frame: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    columns: str | StructType,
    slice_bytes: int = SLICE_BYTES,
    measured: str = "text",
) -> DataFrame:
    """Replace each slice of a frame of texts by any number of rows. `compute` returns one sequence per column."""
    layout = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    fields = to_arrow_schema(layout)

    def run(batches):
        for part in slice_batches(batches, slice_bytes, measured):
            yield pa.record_batch(
                _to_typed_arrays(compute(part), fields), names=fields.names
            )

    return frame.mapInArrow(run, layout)


def annotate(
    docs: DataFrame,
    describe: Callable[..., Sequence],
    columns: str,
    carry: Sequence[str],
    inputs: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The carried columns of each row, followed by `columns`.

    `describe` gets the texts of a slice and its `inputs` columns, and returns one value per text for each new column.
    """
    added = StructType.fromDDL(columns)
    fields = to_arrow_schema(added)
    kept = carried(carry, added.names)
    source = docs.select(*dict.fromkeys([*kept, "text", *inputs]))

    def run(batches):
        for part in slice_batches(batches, slice_bytes):
            values = _to_typed_arrays(
                describe(get_utf8_texts(part), *(part[name] for name in inputs)), fields
            )
            yield pa.record_batch(
                [*(part[name] for name in kept), *values], names=[*kept, *fields.names]
            )

    return source.mapInArrow(
        run, StructType([*(source.schema[name] for name in kept), *added])
    )


def filter_by_operator(
    docs: DataFrame, judge: Callable[..., DataFrame], verdict: Column
) -> DataFrame:
    """The rows of `docs`, unchanged, for which `verdict` holds on the results of an operator `judge(docs, carry=...)`.

    The columns travel under neutral names, so none is lost to a result of the same name.
    """
    aliases = [
        "text" if name == "text" else f"_{place}"
        for place, name in enumerate(docs.columns)
    ]
    return (
        judge(docs.toDF(*aliases), carry=aliases)
        .where(verdict)
        .select(*aliases)
        .toDF(*docs.columns)
    )


def _to_typed_arrays(columns: Sequence, fields: pa.Schema) -> list[pa.Array]:
    return [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, fields, strict=True)
    ]
