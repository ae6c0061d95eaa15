import pytest

from emberline import storage
from emberline.operators.joins import is_small
from emberline.session import materialize
from tests.support import disable_broadcast_joins


@pytest.fixture(params=["local", "remote"])
def folder(request, tmp_path, remote_folder):
    return remote_folder if request.param == "remote" else str(tmp_path)


def test_write_overwrite_list_and_read_files(folder):
    path = f"{folder}/a b/note.bin"
    assert not storage.exists(path) and storage.list_names(f"{folder}/a b") == []
    for content in (b"", bytes(range(256)) * 300):
        storage.write_bytes(path, content)
        assert storage.exists(path) and storage.read_bytes(path) == content
    storage.make_folder(f"{folder}/a b/inner")
    assert storage.list_names(f"{folder}/a b") == ["inner", "note.bin"]
    assert storage.to_url(path).endswith("/a%20b/note.bin")
    with pytest.raises(ValueError, match="more than the limit"):
        storage.read_bytes(path, max_bytes=100)


def test_scratch_table_has_size_estimate_and_cleanup_preserves_other_files(
    spark, folder
):
    storage.write_json(f"{folder}/other.json", {})
    scratch = storage.ScratchFolder(folder, "numbers")
    materialized_df = materialize(spark.range(1000), scratch.path)
    assert is_small(materialized_df)
    with disable_broadcast_joins(spark):
        assert not is_small(materialized_df)
    with pytest.raises(ValueError, match="not a name inside"):
        scratch.remove("..")
    scratch.remove()
    assert storage.list_names(folder) == ["other.json"]
