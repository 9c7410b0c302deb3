SELECT _id, booktitle, area FROM labelled
