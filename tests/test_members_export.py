"""Members' data documents hold every row about a member, unchanged."""

from __future__ import annotations

import json

import duckdb

from storelens.plans.members import member_data_export, write_member_documents


def test_documents_hold_everything_once(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    rows = {r.member_id: r for r in member_data_export(spark, root).collect()}
    con = duckdb.connect()

    def ids(sql: str) -> dict:
        found = con.execute(sql.replace("@", root)).fetchall()
        return {m: {i for k, i in found if k == m} for m in rows}

    erased = {m for m, in con.execute(f"SELECT member_id FROM '{root}/member_updates.parquet' WHERE op = 'erase'").fetchall()}
    members = {m for m, in con.execute(f"SELECT member_id FROM '{root}/members.parquet'").fetchall()}
    assert set(rows) == members - erased
    documents = {m: json.loads(r.document) for m, r in rows.items()}
    for field, table, key, count in [("changes", "member_updates", "change_id", "changes"), ("receipts", "receipts", "receipt_id", "receipts"),
                                     ("hits", "site_hits", "hit_id", "hits"), ("feedback", "feedback", "response_id", "answers")]:
        expected = ids(f"SELECT DISTINCT member_id, {key} FROM '@/{table}.parquet' WHERE member_id IS NOT NULL")
        for m, document in documents.items():
            found = [row[key] for row in document[field]]
            assert set(found) == expected[m] and len(found) == len(expected[m]) == rows[m][count]
    lines = ids("SELECT DISTINCT member_id, l.receipt_id * 1000 + line_no FROM '@/receipts.parquet' JOIN '@/receipt_lines.parquet' l "
                "USING (receipt_id) WHERE member_id IS NOT NULL")
    assert all(len(lines[m]) == r.lines == sum(len(x["lines"]) for x in documents[m]["receipts"]) for m, r in rows.items())
    comments = dict(con.execute(f"SELECT response_id, comment FROM '{root}/feedback.parquet'").fetchall())
    assert all(f.get("comment") == comments[f["response_id"]] for d in documents.values() for f in d["feedback"])

    written = spark.read.text(write_member_documents(member_data_export(spark, root), f"{scratch_dir}/documents"))
    assert sorted(json.loads(r[0])["member"]["member_id"] for r in written.collect()) == sorted(rows)
