"""Structured Streaming versions of the reports.

Flight records and API responses arrive as files in a landing folder. Each job reads them with
the file stream source, keeps its state in a checkpoint folder and writes an exactly-once sink,
so it can be stopped at any point and restarted with the same checkpoint without losing or
double counting a row:

* aggregates keep per-key partial state (counts, sums, min/max, exact moments) in the state store
  and rewrite their bounded result table after every micro-batch (complete output mode);
* row-level jobs append through the file sink, whose commit log makes each file visible once.
"""
