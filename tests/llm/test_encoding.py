"""Token ids put together from parts equal those of the whole texts."""

import pytest
from tokenizers import AddedToken

from tablewash.llm.encoding import PieceEncoder, _token_bytes

# Made up to hold every kind of border between words, and a special token as plain text.
TEXTS = ["The cat  sat, it's\n on 12 mats. ", " \tété 日本 🙂 x", None, "", " ", "a <|endoftext|> b<|endoftext|> c </s> d", "The cat sat again"]


class Counted:
    """A tokenizer that notes how many texts it was given at once."""

    def __init__(self, tokenizer):
        self.tokenizer, self.given = tokenizer, []

    def encode_batch_fast(self, texts, **options):
        self.given.append(len(texts))
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_ids_equal_those_of_whole_texts(tokenizer_dir, name):
    coder = PieceEncoder(f"{tokenizer_dir}/{name}.json")
    ids, bounds = coder.encode(TEXTS)
    whole = [coder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == whole


def test_new_words_are_encoded_as_one_text(tokenizer_dir):
    coder = PieceEncoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    coder.tokenizer = Counted(coder.tokenizer)
    coder.encode(["one two three four five"])
    # The first word has no space before it and stands alone.
    assert coder.tokenizer.given == [1, 1]


def test_parts_that_a_token_reaches_across_are_encoded_one_by_one(tokenizer_dir):
    coder = PieceEncoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    coder.tokenizer.add_tokens([AddedToken("four five", normalized=False)])
    coder.token_bytes = None
    alone = coder.encode(["three four five"])[0].tolist()
    other = PieceEncoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    other.tokenizer.add_tokens([AddedToken("four five", normalized=False)])
    other.token_bytes = _token_bytes(other.tokenizer)
    assert other.encode(["three four five"])[0].tolist() == alone
