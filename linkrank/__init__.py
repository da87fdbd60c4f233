"""Link-graph ranking, structure analysis and run-time reporting on Apache Spark."""

__version__ = "0.1.0"
