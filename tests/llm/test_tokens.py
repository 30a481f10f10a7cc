import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from smogscope.llm.jobs import default_vocabulary
from smogscope.llm.packing import pack_documents, plan_bins
from smogscope.llm.tokens import TextEncoder
from smogscope.llm.training_order import permute, read_records, write_training_order


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizers_library(rows, tokenizer):
    encoder = TextEncoder(default_vocabulary())
    odd = ["<|endoftext|> a", "a <|endoftext|>b", "é ü ß　x", "don't 'll x's", "\t", "a \n b", "123 4a5b !?! x", "𝒳 😀 x😀"]
    for text in odd + [text for _, text, *_ in rows if text]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_piece_has_its_place(docs, rows, tokenizer, nothing):
    found = pack_documents(docs, default_vocabulary()).collect()
    by_document = Counter()
    for doc, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        first = (len(ids) - 1) % 1024 + 1
        for piece, low in enumerate([0, *range(first, len(ids), 1024)]):
            own = ids[low : first if piece == 0 else low + 1024]
            by_document[doc, piece, low, len(own), zlib.crc32(own.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == by_document
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert pack_documents(nothing, default_vocabulary()).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_all_pieces_in_few_sequences(seed):
    rng = np.random.default_rng(seed)
    counts = np.bincount(rng.integers(1, 257, [5, 40, 3000, 100_000][seed]), minlength=257)
    bins = plan_bins(counts, capacity=256, groups=128)
    placed = defaultdict(list)
    for b in bins:
        assert b.free >= 0 and b.free + sum(length for length, _ in b.slots) == 256
        for length, rank in b.slots:
            placed[length].append((rank, rank + b.count))
    for length in range(1, 257):
        end = 0
        for low, high in sorted(placed[length]):
            assert low == end
            end = high
        assert end == counts[length]
    least = -(-int(counts @ np.arange(257)) // 256)
    assert sum(b.count for b in bins) <= 1.02 * least + 2


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_permutation_reaches_every_slot_once(size):
    assert sorted(permute(np.arange(size), size, key=9).tolist()) == list(range(size))


def test_shards_hold_every_token_once(docs, rows, tokenizer, scratch, nothing):
    index = write_training_order(docs, default_vocabulary(), scratch, key=7, tokens=64, shards=5).collect()
    assert sorted(r.position for r in index) == list(range(len(index)))
    got, owners = Counter(), set()
    for r in sorted(index, key=lambda r: r.position):
        record = read_records(f"{scratch}/{r.file}", r.record, 1, tokens=64)[0]
        assert zlib.crc32(record.astype("<u2").tobytes()) == r.crc32
        got.update(record[: r.n_tokens].tolist())
        owners.update(r.doc_ids)
    wanted = Counter()
    for _, text, *_ in rows:
        wanted.update([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    assert got == wanted
    assert owners == {doc for doc, *_ in rows}
    again = write_training_order(docs, default_vocabulary(), scratch + "/again", key=7, tokens=64, shards=5).collect()
    assert sorted(index) == sorted(again)
    assert write_training_order(nothing, default_vocabulary(), scratch + "/empty", key=7).count() == 0
