from topicloom.functions import text as tx


def _one_col(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[1] for r in df.select("k", expr.alias("out")).orderBy("k").collect()]


def test_clean_text_cases(spark):
    rows = [
        (1, "<b>Привет</b>, мир!", "Смотри http://x.ru/a?b=1 и-так"),
        (2, None, None),
        (3, "ВЕРХНИЙ регистр", "tab\there\r\nline"),
        (4, "", "й"),
        (5, "  leading", "HTTP://UPPER.example 42 цифры"),
        (6, "<a href='x'\r\n>ссылка</a>", "&nbsp;ёлка"),
    ]
    out = _one_col(spark, rows, "k int, title string, description string",
                   tx.clean_text(tx.compose_text("title", "description")))
    assert out == [
        "привет мир смотри итак",
        "",
        "верхний регистр tab here line",
        "и",
        "leading httpupperexample цифры",
        "a hrefx ссылка nbspёлка",
    ]


def test_compose_text_keeps_fields_untrimmed(spark):
    rows = [(1, " a ", "b"), (2, None, "b"), (3, "a", None), (4, None, None)]
    out = _one_col(spark, rows, "k int, title string, description string", tx.compose_text("title", "description"))
    assert out == [" a  b", " b", "a ", " "]


def test_tokenize_and_stopwords_keep_order_and_repeats(spark):
    rows = [(1, "и мама и папа мама"), (2, ""), (3, "один")]
    df = spark.createDataFrame(rows, "k int, t string")
    got = [r[0] for r in df.orderBy("k").select(tx.drop_words(tx.tokenize("t"), ["и"])).collect()]
    assert got == [["мама", "папа", "мама"], [], ["один"]]
    joined = [r[0] for r in df.orderBy("k").select(tx.join_tokens(tx.tokenize("t"))).collect()]
    assert joined == ["и мама и папа мама", "", "один"]


def test_normalize_rubric(spark):
    rows = [(1, "  Политика  И  Общество "), (2, None), (3, ""), (4, "ЭКОНОМИКА\t")]
    out = _one_col(spark, rows, "k int, c string", tx.normalize_rubric("c"))
    assert out == ["политика и общество", "nan", "", "экономика"]
