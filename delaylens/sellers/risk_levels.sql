-- The risk levels: above the lower late percentage, up to and including the upper one.
FROM (VALUES ('Low Risk', -1, 10), ('Medium Risk', 10, 30), ('High Risk', 30, 100)) AS levels(seller_risk, above, up_to)
