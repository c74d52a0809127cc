"""tripcube: where city taxi trips start and end, by time and weather, as Spark DataFrame jobs."""
