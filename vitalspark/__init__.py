"""vitalspark: patient classification from attributes and repeated vital-sign readings, on Spark.

Tables are ingested and cleaned, categories encoded, readings reduced to
per-patient means and standardized, features ranked by mutual information, and
Gaussian naive Bayes, linear SVM, exact shallow trees, their majority vote and
gradient-descent logistic regression are fitted, cross-validated and used to
score a roster, all as distributed DataFrame jobs.
"""

__version__ = "0.1.0"
