SELECT bank,
    count(*) FILTER (identified_theme = 'Account Access Issues') AS account_access_issues,
    count(*) FILTER (identified_theme = 'Transaction Performance') AS transaction_performance,
    count(*) FILTER (identified_theme = 'UI and Design') AS ui_and_design,
    count(*) FILTER (identified_theme = 'Customer Support') AS customer_support,
    count(*) FILTER (identified_theme = 'Feature Requests') AS feature_requests,
    count(*) FILTER (identified_theme = 'General') AS general,
    count(*) - account_access_issues - transaction_performance - ui_and_design - customer_support
        - feature_requests - general AS other
FROM labelled_reviews WHERE bank IS NOT NULL AND identified_theme IS NOT NULL GROUP BY bank
