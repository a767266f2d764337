"""Clean, load, serve and analyse marketplace listings with Apache Spark."""
