"""Word and letter frequency profiling on Spark DataFrames.

The library turns lines of text into frequency rankings of words and letters,
cuts each ranking into popular, common and rare bands, and renders a plain-text
report per corpus. Every step is a DataFrame-to-DataFrame function built from
Spark's own operators, so the same code runs for one small file or for many
corpora at once on a cluster.

Sub-packages:

* ``functions`` - column expressions (text cleaning, tokenising, thresholds).
* ``sources`` - table and text-file readers and writers.
* ``operators`` - the relational building blocks (current lines, tokens,
  counts, ranks, bands, reports, vocabulary statistics, sketches, models).
* ``plans`` - whole jobs that read tables, write results and report.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
