"""Bronze, silver and gold jobs for e-commerce orders and web events, built on plain PySpark."""

__version__ = "0.1.0"
