"""Additional column expressions, composed from Spark's built-in functions so they run entirely in the JVM."""
