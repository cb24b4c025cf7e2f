SELECT msg_id, x AS text, y AS label FROM sms_labelled
