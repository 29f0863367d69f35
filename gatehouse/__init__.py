"""A building-access warehouse on Spark.

Door events and master data files are loaded through landing, staging and target layers into a
star schema with versioned dimensions, which feeds the marts, live tables, reports and models.
"""

__version__ = "0.1.0"
