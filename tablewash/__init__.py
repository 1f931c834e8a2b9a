"""tablewash: turn messy layoff report tables into analysis-ready ones with Spark."""
