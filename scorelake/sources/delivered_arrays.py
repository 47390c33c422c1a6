"""Reader for delivered satellite images in NPY format."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from tokenize import TokenError
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.errors import TooManyValuesError
from scorelake.sources.files import ColumnBatch, FileSet, FileOpener

# Spark's maximum row size, and the bytes used by each value and each nested list.
MAX_ROW_BYTES = 2**31 - 2**16
VALUE_BYTES, LIST_BYTES = 8.125, 24


def read_images(files: FileSet) -> DataFrame:
    """Read one row per file with ``image_id``, ``n_bands``, ``height``, ``width`` and ``pixels``.

    The ID is the file name up to its first dot, and NaN pixels become null. A file that is not
    a complete 3D numeric array gets an error message in ``problem`` instead of an image. A valid
    image that exceeds Spark's row size limit fails the job with an error naming the file.
    """
    decoded_df = files.read(
        _read_image,
        "shape array<int>, pixels array<array<array<double>>>, problem string",
    )
    return decoded_df.select(
        "file_path",
        F.substring_index(F.substring_index("file_path", "/", -1), ".", 1).alias(
            "image_id"
        ),
        *(
            F.col("shape")[i].alias(name)
            for i, name in enumerate(("n_bands", "height", "width"))
        ),
        "pixels",
        "problem",
    )


def _read_image(
    file: Mapping[str, Any], open_file: FileOpener
) -> Iterator[ColumnBatch]:
    # Let storage errors propagate so that Spark retries the task instead of rejecting the file.
    try:
        with open_file() as stream:
            image = _load_array(stream, file["file_path"], file["n_bytes"])
    except (ValueError, TypeError, SyntaxError, TokenError) as error:
        yield {"shape": [None], "pixels": [None], "problem": [str(error)]}
    else:
        yield {
            "shape": [image.shape],
            "pixels": _to_nested_array(image),
            "problem": [None],
        }


def _load_array(stream: BinaryIO, path: str, file_size: int) -> np.ndarray:
    """Load an NPY array, validating its header against the file size before allocating memory."""
    is_v1 = npy.read_magic(stream) == (1, 0)
    read_header = npy.read_array_header_1_0 if is_v1 else npy.read_array_header_2_0
    shape, _, dtype = read_header(stream)
    if len(shape) != 3 or min(shape) < 0 or dtype.kind not in "iuf":
        raise ValueError(
            f"expected three dimensions of numbers, found {shape} of {dtype}"
        )
    if stream.tell() + math.prod(shape) * dtype.itemsize > file_size:
        raise ValueError("the file ends before its array does")
    if (
        math.prod(shape) * VALUE_BYTES + shape[0] * (1 + shape[1]) * LIST_BYTES
        > MAX_ROW_BYTES
    ):
        raise TooManyValuesError(
            f"{path} has the shape {shape}, which is too large for one row"
        )
    stream.seek(0)
    return npy.read_array(stream, allow_pickle=False)


def _to_nested_array(image: np.ndarray) -> pa.Array:
    """Convert an image to a single-element Arrow array of nested lists (band, row, value)."""
    nested = pa.array(image.astype(np.float64).ravel(), from_pandas=True)
    for axis in reversed(range(image.ndim)):
        n_lists = math.prod(image.shape[:axis])
        offsets = np.arange(n_lists + 1, dtype=np.int32) * image.shape[axis]
        nested = pa.ListArray.from_arrays(offsets, nested)
    return nested
