"""rillflow: event-stream and change-log jobs as Spark DataFrame plans."""
