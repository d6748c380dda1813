import random

from stopwise.llm import queries
from stopwise.llm.line_templates import drop_template_lines
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import plain
from tests.llm.made_up import collect_by_doc_id, documents, generate_words, read_texts


def get_cleaned_texts(docs, **options) -> list[str]:
    return [
        row["text"]
        for _, row in sorted(
            collect_by_doc_id(drop_template_lines(docs, **options)).items()
        )
    ]


def test_drops_templates_with_variable_fields_and_keeps_prose_with_shared_prefix(spark):
    rng, texts, expected = random.Random(0), [], []
    for page, name in enumerate(["ann", "ann", "bo", "cy", "di", "ed"]):
        body_lines = [" ".join(["It", "was", *generate_words(rng, 6)]), "", "The end"]
        boilerplate = [f"Page {page} of 9", f"Posted by {name}  in the forum\r"]
        boilerplate.append("word " * 40 + name)
        texts.append("\n".join([boilerplate[0], *body_lines, *boilerplate]))
        expected.append("\n".join(body_lines))
    assert get_cleaned_texts(documents(spark, texts)) == expected


def test_template_requires_min_distinct_documents(spark):
    notice = "all rights reserved\n"
    texts = [notice * 9, f"{notice}1 2 3", f"{notice}2 3 4"]
    docs = documents(spark, texts)
    assert get_cleaned_texts(docs.union(docs), min_documents=4) == texts
    assert get_cleaned_texts(docs, min_documents=3) == ["", "1 2 3", "2 3 4"]
    assert get_cleaned_texts(docs, min_documents=2, keep_first=True) == [
        texts[0],
        "1 2 3",
        "2 3 4",
    ]


def test_sample_matches_reference_without_python_udfs(spark, larger_sample_dir):
    texts = read_texts(larger_sample_dir)
    result = queries.line_dedup(spark, larger_sample_dir)
    template_lines = plain.find_template_lines(texts)
    expected = []
    for doc_id, text in texts.items():
        lines = text.split("\n")
        retained_lines = [
            line
            for index, line in enumerate(lines)
            if (doc_id, index) not in template_lines
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert_same_rows(result, expected)
    assert any(row[-1] for row in expected) and "Python" not in get_physical_plan(
        result
    )


def test_drops_short_lines_with_high_document_frequency(spark):
    bodies = ["Yes.\n\n"] * 19 + ["No.\n\n"]
    texts = [
        f"Advertisement\nPage {page}\n版权所有\n{body}"
        for page, body in enumerate(bodies)
    ]
    assert get_cleaned_texts(documents(spark, texts)) == bodies
    assert get_cleaned_texts(documents(spark, texts), keep_first=True) == [
        texts[0],
        *bodies[1:],
    ]


def test_keeps_first_occurrence_of_duplicate_long_line(spark):
    rng = random.Random(0)
    long_line, shorter_line, unique_line = (
        " ".join(generate_words(rng, size)) for size in (51, 50, 9)
    )
    texts = [
        f"{long_line}\n{shorter_line}",
        f"{unique_line}\n{long_line}",
        shorter_line,
    ]
    assert get_cleaned_texts(documents(spark, texts)) == [
        texts[0],
        unique_line,
        shorter_line,
    ]
    only_long_result = get_cleaned_texts(
        documents(spark, texts), min_documents=2, only_long=True
    )
    assert only_long_result == [shorter_line, unique_line, shorter_line]


def test_drops_bylines_and_mostly_numeric_lines(spark):
    rng = random.Random(0)
    bodies = [" ".join(generate_words(rng, 12)) for _ in range(30)]
    texts = [
        f"Posted by {generate_words(rng, 1)[0]}\n2024-01-{day:02} 12:{day:02} INFO\n{body}"
        for day, body in enumerate(bodies, 1)
    ]
    assert get_cleaned_texts(documents(spark, texts)) == bodies


def test_drops_long_template_with_scattered_variable_words(spark):
    rng = random.Random(0)
    notice = generate_words(rng, 80)
    texts = [notice.copy() for _ in range(5)]
    for text in texts:
        text[7::16] = (generate_words(rng, 1)[0] for _ in range(5))
    assert get_cleaned_texts(documents(spark, texts)) == [""] * 5
