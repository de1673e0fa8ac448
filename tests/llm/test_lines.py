from jobmarket.llm import lines

SPACES = " \t\n\v\f\r"


def plain(rows):
    """The same removal, row by row in id order."""
    seen, out = {}, {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        parts = text.split("\n")
        own = [(i, part.strip(" ")) for i, part in enumerate(parts) if part.strip(SPACES)]
        gone = set()
        for at in range(len(own) - 2):
            window = own[at:at + 3]
            place = (doc_id, window[0][0])
            if seen.setdefault(tuple(line for _, line in window), place) != place:
                gone |= {i for i, _ in window}
        out[doc_id] = (len(parts), len(gone), "\n".join(part for i, part in enumerate(parts) if i not in gone))
    return out


def test_later_windows_go(spark):
    song = "la la\n la lo \nlo lo"  # made up for this test
    rows = [(1, f"intro\n{song}\nend"), (2, f"{song}\nother\nlines"), (3, f"x\ny\n\n{song}\n{song}\nz"), (4, "la la\nla lo"), (5, None), (5, None),
            (6, "a\nb\nc\na\nb\nc\na"), (7, "b\nc\na\n\t\nb")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in found} == plain(rows)


def test_odd_rows(docs, rows, nothing):
    unnamed = docs.filter("doc_id is not null")
    found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in lines.remove_repeated_lines(unnamed).collect()}
    assert found == plain(rows)
    assert any(removed for _, removed, _ in found.values())
    assert lines.remove_repeated_lines(docs).count() == len(rows)
    assert lines.remove_repeated_lines(nothing).count() == 0


def test_long_text_that_repeats_throughout(spark):
    text = "\n".join(f"row {i % 1000}" for i in range(200_000))
    row = lines.remove_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_lines, row.text) == (200_000, "\n".join(text.split("\n")[:1000]))
