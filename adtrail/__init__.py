"""adtrail: reporting, tagging and identity jobs for mobile advertising logs, on Spark DataFrames."""
