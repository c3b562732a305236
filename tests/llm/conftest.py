import pytest

SMALL_LIMIT_OVERRIDES = {
    "quillwort.llm.chat_windows.BATCH_ROWS": 3,
    "quillwort.llm.chat_windows.BLOCK_TURNS": 7,
    "quillwort.llm.lattice.BLOCK_NODES": 500,
    "quillwort.llm.line_filters.MAX_BITMAP_BITS": 128,
    "quillwort.llm.mixing.MAX_SORTED_ROWS": 30,
    "quillwort.llm.mixing.PRIORITY_BINS": 4,
    "quillwort.llm.set_joins.CHUNK_ELEMENTS": 300,
    "quillwort.llm.set_joins.CHUNK_PAIRS": 200,
    "quillwort.llm.set_joins.KERNEL_BYTES": 20_000,
    "quillwort.llm.set_joins.TILE_LOAD": 8,
    "quillwort.llm.text_batches.DICTIONARY_BYTES": 9000,
    "quillwort.llm.text_batches.SLICE_BYTES": 2000,
    "quillwort.llm.text_batches.WORD_SLICE_BYTES": 1500,
}


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size limits so a few hundred rows span multiple tiles, blocks and slices."""
    for name, value in SMALL_LIMIT_OVERRIDES.items():
        monkeypatch.setattr(name, value)
