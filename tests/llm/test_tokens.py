import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from phonolink.llm.tokens import default_vocabulary_path, make_word_encoder


def encode_word(tokenizer, word):
    return tokenizer.encode(word, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def usual():
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    return tokenizer, make_word_encoder(tokenizer)


@settings(deadline=None, max_examples=500)
@given(
    st.text("abehnstAZéÉßÿµªñЖяЁ") | st.text("as'1.,İΣ́K😀") | st.text(),
    st.sampled_from(["", ".", ",", "?", "?!", "'s", "<|endoftext|>"]),
)
def test_word_encoder_matches_tokenizer_ids(usual, stem, suffix):
    tokenizer, encode = usual
    assert encode(stem + suffix) == encode_word(tokenizer, stem + suffix)


def test_simple_words_bypass_normalization_and_pre_tokenization():
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    encode = make_word_encoder(tokenizer)
    expected = encode_word(tokenizer, "Éléphant,")
    tokenizer.normalizer = normalizers.Replace("p", "q")
    assert encode("Éléphant,") == expected != encode_word(tokenizer, "Éléphant,")


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["ass"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("ss", "z")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
    ],
    ids=["a plain added token", "a rule for two letters", "marks stay with the word"],
)
def test_word_encoder_matches_tokenizer_with_multi_character_rules(change):
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    change(tokenizer)
    assert make_word_encoder(tokenizer)("classes.") == encode_word(
        tokenizer, "classes."
    )
