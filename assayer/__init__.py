"""assayer: data-quality checks for topic readings, written as Spark jobs.

The package decodes JSON messages from a topic, validates every reading
against declared column rules, writes cleansed rows and a quarantine table,
evaluates dataset constraints, logs each micro-batch and generates seeded
stand-in data.  Every step is a DataFrame transformation, so the same code
serves batch tables and Structured Streaming micro-batches.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
