SELECT unnest(['labelled', 'unlabelled']) AS dataset
