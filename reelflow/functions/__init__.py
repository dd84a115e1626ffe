"""Column expressions shared by operators: rating validity, genres, hash
split buckets, factor arithmetic and URL checks. All are built-in Spark
expressions, so they run inside whole-stage code generation."""
