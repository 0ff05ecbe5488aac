"""Fault injection helpers that simulate job crashes and corrupt data files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from countinghouse.sources.storage import Folder
from countinghouse.sources.warehouse import Table


@contextmanager
def stopped_while_writing(table_name: str, finished: bool) -> Iterator[None]:
    """Fail the enclosed job just before its next commit to the table, or after if `finished`."""
    original_touch = Folder.touch

    def touch_with_fault(folder: Folder, name: str) -> None:
        is_target = (
            folder.absolute_path.endswith(f"/{table_name}/_done")
            and "-create-" not in name
        )
        if finished or not is_target:
            original_touch(folder, name)
        if is_target:
            raise OSError("stopped by the test")

    with (
        pytest.MonkeyPatch.context() as patch,
        pytest.raises(Exception, match="stopped by the test"),
    ):
        patch.setattr(Folder, "touch", touch_with_fault)
        yield


@contextmanager
def last_part_left_alone(table: Table) -> Iterator[None]:
    """Assert that the enclosed jobs neither read nor replace the table's last data folder."""
    folder = table.folders()[-1]
    (file,) = Path(folder).glob("*.parquet")
    original_content = file.read_bytes()
    # Temporarily corrupt the file so that any attempt to read it fails.
    file.write_bytes(bytes(len(original_content)))
    yield
    file.write_bytes(original_content)
    assert folder in table.folders()
