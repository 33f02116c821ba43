"""Tests that compression of small files has low memory overhead. The records are synthetic."""

import io
import lzma

import pytest

from feedfold.compression import compressing
from feedfold.sinks.csv_files import FOLDER_COLUMN, write_compressed_parts

SMALL_MEMORY = 1 << 20


@pytest.mark.parametrize("lines", [0, 10, 50_000])
def test_xz_dictionary_size_fits_known_input_size(lines):
    buffer = io.BytesIO()
    data = "".join(f"{number},a\n" for number in range(lines)).encode()
    with compressing(buffer, ".xz", len(data)) as stream:
        stream.write(data)
    assert lzma.decompress(buffer.getvalue(), memlimit=SMALL_MEMORY) == data


def test_small_master_uses_small_xz_dictionary(spark, tmp_path):
    columns = [
        f"'m' AS {FOLDER_COLUMN}",
        "0L AS part",
        "'.xz' AS ending",
        "id AS place",
        "string(id) AS text",
    ]
    write_compressed_parts(
        spark.range(3, numPartitions=1).selectExpr(*columns), str(tmp_path)
    )
    (part_file,) = tmp_path.glob("*/*")
    assert (
        lzma.decompress(part_file.read_bytes(), memlimit=SMALL_MEMORY) == b"0\n1\n2\n"
    )
