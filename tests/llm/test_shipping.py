"""Text operators on executors that don't have this package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F
from tagflow.llm import language_id, prefix_trie, ranked_search, simhash, substring_dedup, toxicity
from tagflow.session import build_session

spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[2]})
missing = spark.range(1).select(F.udf(lambda x: __import__("importlib").util.find_spec("tagflow") is None, "boolean")("id")).first()[0]
assert missing, "the workers see the package"
rows = [(i, "one two three four five " * 9 + "bad" * (i % 3 == 0), "en" if i % 2 else "xx", int(i % 3 == 0)) for i in range(60)]
docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
assert simhash.near_duplicates(docs).count() == 60
assert docs.select(language_id.language(F.col("text"), language_id.train(docs))).collect()
model = toxicity.train_on_labels(docs, docs.select("doc_id", "toxic"))
assert model and docs.select(toxicity.toxicity_score(F.col("text"), model)).collect()
assert ranked_search.search(docs, docs.limit(3).withColumnRenamed("doc_id", "item_id")).count() == 150
assert substring_dedup.drop_repeated_passages(docs).count() == 60
turns = docs.selectExpr("doc_id as conv_id", "1 as turn", "lang as role", "text")
assert prefix_trie.end_digests(prefix_trie.conversation_tree(turns).ends).count() == 4
"""


def test_workers_without_the_package(tmp_path):
    repo = Path(__file__).resolve().parents[2]
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(repo), str(tmp_path / "shared")], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
