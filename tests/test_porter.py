import pytest

from tonelex.functions.porter import porter_stem

# Examples from Porter's paper, with the stems the full algorithm gives.
PAPER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky",
    "relational": "relat", "conditional": "condit", "rational": "ration", "valenci": "valenc",
    "hesitanci": "hesit", "digitizer": "digit", "conformabli": "conform", "radicalli": "radic",
    "differentli": "differ", "vileli": "vile", "analogousli": "analog", "vietnamization": "vietnam",
    "predication": "predic", "operator": "oper", "feudalism": "feudal", "decisiveness": "decis",
    "hopefulness": "hope", "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit",
    "sensibiliti": "sensibl",
    "triplicate": "triplic", "formative": "form", "formalize": "formal", "electriciti": "electr",
    "electrical": "electr", "hopeful": "hope", "goodness": "good",
    "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
    "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "homologou": "homolog", "communism": "commun", "activate": "activ", "angulariti": "angular",
    "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
}


@pytest.mark.parametrize("word,stem", sorted(PAPER_EXAMPLES.items()))
def test_paper_examples(word, stem):
    assert porter_stem(word) == stem


def test_short_and_odd_tokens():
    assert porter_stem("is") == "is"
    assert porter_stem("a") == "a"
    assert porter_stem("b2b") == "b2b"
    # Non-ASCII letters count as consonants, so the rules still apply.
    assert porter_stem("cafés") == "café"
    assert porter_stem("x_ying") == "x_y"


def test_same_token_same_stem(spark):
    from pyspark.sql import functions as F

    from tonelex.functions.porter import stem_tokens

    df = spark.createDataFrame([(["running", "runs", "running"],), ([],), (["ran"],)], "tokens array<string>")
    out = [r.s for r in df.select(stem_tokens(F.col("tokens")).alias("s")).collect()]
    assert out == [["run", "run", "run"], [], ["ran"]]
