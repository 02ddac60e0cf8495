"""Jobs that export data to other systems: documents for apps and tables in a relational database."""
