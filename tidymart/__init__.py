"""Profile, clean and join the raw tables of an online marketplace with PySpark."""

__version__ = "0.1.0"
