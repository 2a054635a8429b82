"""pairsmith: build prompt/response datasets at cluster scale with PySpark.

Every step of a generation run -- reading a source table, drawing an exact
random sample, removing repeated texts, rendering prompts, running batch
inference on executors and saving the result -- is a plain
``DataFrame -> DataFrame`` function, so the steps compose with
``DataFrame.transform`` and Catalyst plans the whole run at once.

Subpackages:

* ``functions``  column expressions: text rendering, templates, JSON replies
* ``sources``    readers: tables, snapshot splits, files, uploaded bundles
* ``operators``  sampling, dedup, ordering, prompts, inference, call logs,
                 profiles and sketches
* ``plans``      run specs, whole runs, sinks and the named jobs
* ``streaming``  incremental versions of dedup, generation and ingestion
"""

__version__ = "0.1.0"
